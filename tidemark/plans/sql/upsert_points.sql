-- One point per series and time: the latest received wins, then the
-- larger request_id, then the larger value.
SELECT metric, series_key, ts, value, tags, request_id, received_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY metric, series_key, ts
                                 ORDER BY received_at DESC, request_id DESC, value DESC) AS rn
    FROM valid_points
)
WHERE rn = 1
