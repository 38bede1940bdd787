-- Every stored series with its tags, points, time span and number of days.
SELECT metric, series_key, any_value(tags) AS tags, count(*) AS n_points, min(ts) AS first_ts,
       max(ts) AS last_ts, CAST(count(DISTINCT day) AS INTEGER) AS n_days
FROM valid_points GROUP BY metric, series_key
