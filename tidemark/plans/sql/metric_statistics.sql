-- Per metric: points, series, time span and value range.
SELECT metric, count(*) AS n_points, count(DISTINCT series_key) AS n_series,
       min(ts) AS first_ts, max(ts) AS last_ts, min(value) AS min_value, max(value) AS max_value
FROM valid_points GROUP BY metric
