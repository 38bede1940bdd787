-- One-minute maxima and point counts per series, late points included.
SELECT metric, series_key,
       make_timestamp((epoch_ms(ts) - epoch_ms(ts) % 60000) * 1000) AS bucket,
       max(value) AS value, count(*) AS n_points
FROM valid_points
GROUP BY ALL
