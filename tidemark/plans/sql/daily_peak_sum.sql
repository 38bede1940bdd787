-- Per shard 0 and 1 and UTC day, the sum over users of each user's largest
-- purchase that day, over the first two weeks of 2024.
WITH pts AS (
    SELECT CAST(user_id % 4 AS VARCHAR) AS shard, user_id, make_timestamp(epoch_us(ts) // 1000 * 1000) AS ts, value
    FROM events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), sel AS (
    SELECT * FROM pts
    WHERE shard IN ('0', '1') AND ts BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-01-15 00:00:00'
), daily AS (
    SELECT shard, user_id, date_trunc('day', ts) AS day, max(value) AS value FROM sel GROUP BY ALL
)
SELECT shard, day, sum(value) AS value, count(*) AS n_users FROM daily GROUP BY ALL
