-- Three sub-queries over one day of the gateway: CPU summed, CPU max,
-- memory averaged per timestamp, each tagged by its index.
WITH p AS (
    SELECT * FROM valid_points
    WHERE tags['host'] = 'edge-gw-01'
      AND ts BETWEEN TIMESTAMP '2024-03-20 00:00:00' AND TIMESTAMP '2024-03-21 00:00:00'
), k AS (SELECT *, '{"host":' || to_json(tags['host']) || '}' AS group_key FROM p)
SELECT 0 AS query_index, metric, group_key, ts, sum(value) AS value FROM k WHERE metric = 'sys.cpu.user' GROUP BY ALL
UNION ALL
SELECT 1, metric, group_key, ts, max(value) FROM k WHERE metric = 'sys.cpu.user' GROUP BY ALL
UNION ALL
SELECT 2, metric, group_key, ts, avg(value) FROM k WHERE metric = 'sys.mem.used' GROUP BY ALL
