-- Growth of the byte counters per data center and UTC day; a lower value than
-- before means a restart from 0.
WITH latest AS (
    SELECT metric, series_key, tags['dc'] AS dc, ts, value
    FROM valid_points
    WHERE metric IN ('sys.net.bytes_in', 'sys.net.bytes_out') AND tags['dc'] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY metric, series_key, ts
                               ORDER BY received_at DESC, request_id DESC, value DESC) = 1
), steps AS (
    SELECT *, lag(value) OVER (PARTITION BY metric, series_key ORDER BY ts) AS before FROM latest
)
SELECT dc, metric, CAST(ts AS DATE) AS day,
       sum(CASE WHEN value < before THEN value ELSE value - before END) AS bytes,
       count(*) FILTER (WHERE value < before) AS resets
FROM steps WHERE before IS NOT NULL GROUP BY ALL
