-- Each temperature series as parallel time-ordered lists.
SELECT metric, series_key, any_value(tags) AS tags,
       list(ts ORDER BY ts, value) AS timestamps, list(value ORDER BY ts, value) AS "values",
       CAST(count(*) AS INTEGER) AS n_points
FROM valid_points
WHERE metric = 'env.temp.celsius'
GROUP BY metric, series_key
