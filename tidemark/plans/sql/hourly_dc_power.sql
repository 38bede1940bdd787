-- Hourly average power per series, summed per data center.
WITH per_series AS (
    SELECT tags['dc'] AS dc, series_key,
           make_timestamp((epoch_ms(ts) - epoch_ms(ts) % 3600000) * 1000) AS bucket, avg(value) AS value
    FROM valid_points
    WHERE metric = 'power.draw.watts' AND tags['dc'] IS NOT NULL
    GROUP BY ALL
)
SELECT dc, bucket, sum(value) AS value, count(*) AS n_series FROM per_series GROUP BY ALL
