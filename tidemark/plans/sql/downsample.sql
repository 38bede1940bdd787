-- Hourly maxima of each latency series; empty hours give no row.
SELECT metric, series_key,
       make_timestamp((epoch_ms(ts) - epoch_ms(ts) % 3600000) * 1000) AS bucket,
       max(value) AS value, count(*) AS n_points
FROM valid_points
WHERE metric = 'app.http.latency_ms'
GROUP BY ALL
