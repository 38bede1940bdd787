-- The series query with epoch-millisecond timestamps.
WITH g AS (
    SELECT metric, '{"dc":' || to_json(tags['dc']) || ',"env":' || to_json(tags['env']) || '}' AS group_key,
           ts, sum(value) AS value
    FROM valid_points
    WHERE metric = 'sys.cpu.user' AND tags['dc'] = 'ams1' AND tags['env'] = 'prod'
      AND ts BETWEEN TIMESTAMP '2024-03-04 00:00:00' AND TIMESTAMP '2024-03-05 00:00:00'
    GROUP BY ALL
)
SELECT metric, group_key, list(epoch_ms(ts) ORDER BY ts) AS timestamps_ms, list(value ORDER BY ts) AS "values"
FROM g GROUP BY metric, group_key
