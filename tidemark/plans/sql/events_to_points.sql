-- Event rows as points: type as metric, user and shard as tags.
SELECT event_type AS metric,
       make_timestamp(epoch_us(ts) // 1000 * 1000) AS ts,
       value,
       CASE WHEN user_id IS NULL THEN MAP {}::MAP(VARCHAR, VARCHAR)
            ELSE MAP {'shard': CAST(user_id % 4 AS VARCHAR), 'user': CAST(user_id AS VARCHAR)} END AS tags,
       CASE WHEN user_id IS NULL THEN '{}'
            ELSE '{"shard":"' || CAST(user_id % 4 AS VARCHAR) || '","user":"' || CAST(user_id AS VARCHAR) || '"}' END AS series_key
FROM events
WHERE event_type IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
