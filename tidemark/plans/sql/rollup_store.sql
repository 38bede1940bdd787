-- Count, sum and range of every series per hour and per day.
SELECT metric, series_key, 'hour' AS unit, date_trunc('hour', ts) AS bucket,
       count(*) AS n_points, sum(value) AS sum_value, min(value) AS min_value, max(value) AS max_value
FROM valid_points GROUP BY ALL
UNION ALL
SELECT metric, series_key, 'day', date_trunc('day', ts), count(*), sum(value), min(value), max(value)
FROM valid_points GROUP BY ALL
