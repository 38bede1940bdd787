-- One point per series and timestamp: the average, count and spread.
SELECT metric, series_key, ts, avg(value) AS value, count(*) AS n, max(value) - min(value) AS spread
FROM valid_points
GROUP BY ALL
