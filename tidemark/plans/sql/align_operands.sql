-- Hourly maxima of used (a) and free (b) memory per series, summed per
-- (dc, host) group, side by side; NULL where an operand has no value.
WITH d AS (
    SELECT metric, series_key, tags,
           make_timestamp((epoch_ms(ts) - epoch_ms(ts) % 3600000) * 1000) AS ts, max(value) AS value
    FROM valid_points
    WHERE metric IN ('sys.mem.used', 'sys.mem.free') AND tags['dc'] IN ('ams1', 'fra2') AND tags['host'] IS NOT NULL
      AND ts BETWEEN TIMESTAMP '2024-03-08 00:00:00' AND TIMESTAMP '2024-03-09 00:00:00'
    GROUP BY metric, series_key, tags, 4
), g AS (
    SELECT metric, '{"dc":' || to_json(tags['dc']) || ',"host":' || to_json(tags['host']) || '}' AS group_key,
           ts, sum(value) AS value
    FROM d GROUP BY ALL
)
SELECT group_key, ts,
       max(value) FILTER (WHERE metric = 'sys.mem.used') AS a,
       max(value) FILTER (WHERE metric = 'sys.mem.free') AS b
FROM g GROUP BY group_key, ts
