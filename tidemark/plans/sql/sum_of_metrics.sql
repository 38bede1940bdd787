-- Bytes in plus bytes out of dc ams1 at every timestamp of either, over
-- one day; NaN where one of them has no point at that time.
WITH g AS (
    SELECT metric, ts, sum(value) AS value
    FROM valid_points
    WHERE metric IN ('sys.net.bytes_in', 'sys.net.bytes_out') AND tags['dc'] = 'ams1'
      AND ts BETWEEN TIMESTAMP '2024-03-12 00:00:00' AND TIMESTAMP '2024-03-13 00:00:00'
    GROUP BY ALL
), aligned AS (
    SELECT ts,
           max(value) FILTER (WHERE metric = 'sys.net.bytes_in') AS m1,
           max(value) FILTER (WHERE metric = 'sys.net.bytes_out') AS m2
    FROM g GROUP BY ts
)
SELECT ts, coalesce(m1, 'NaN'::DOUBLE) + coalesce(m2, 'NaN'::DOUBLE) AS value FROM aligned
