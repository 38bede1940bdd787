-- First and last disk-read value of each series per 15 minutes.
SELECT metric, series_key,
       make_timestamp((epoch_ms(ts) - epoch_ms(ts) % 900000) * 1000) AS bucket,
       arg_min(value, (ts, value)) AS first, arg_max(value, (ts, value)) AS last
FROM valid_points
WHERE metric = 'sys.disk.read_bytes'
GROUP BY ALL
