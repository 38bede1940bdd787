-- Points and series in, rows and groups out, per sub-query.
WITH p AS (
    SELECT * FROM valid_points
    WHERE tags['host'] = 'edge-gw-01'
      AND ts BETWEEN TIMESTAMP '2024-03-20 00:00:00' AND TIMESTAMP '2024-03-21 00:00:00'
), q AS (
    SELECT * FROM (VALUES (0, 'sys.cpu.user'), (1, 'sys.cpu.user'), (2, 'sys.mem.used')) t(query_index, metric)
), s AS (
    SELECT q.query_index, q.metric, count(p.ts) AS points_in,
           count(DISTINCT p.series_key) AS series_in,
           count(DISTINCT CASE WHEN p.ts IS NOT NULL THEN (p.tags['host'], p.ts) END) AS points_out,
           count(DISTINCT CASE WHEN p.ts IS NOT NULL THEN '{"host":' || to_json(p.tags['host']) || '}' END) AS groups_out
    FROM q LEFT JOIN p ON p.metric = q.metric
    GROUP BY q.query_index, q.metric
)
SELECT CAST(query_index AS INTEGER) AS query_index, metric, points_in, series_in, points_out, groups_out FROM s
