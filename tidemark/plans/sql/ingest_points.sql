-- Every valid point, repeats kept.
SELECT metric, ts, value, tags, series_key, day, request_id, received_at
FROM valid_points
