-- Each formula output added up across its groups per hour; NULL if any
-- group is NULL, else NaN if any is NaN.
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
), aligned AS (
    SELECT group_key, ts,
           max(value) FILTER (WHERE metric = 'sys.mem.used') AS a,
           max(value) FILTER (WHERE metric = 'sys.mem.free') AS b
    FROM g GROUP BY group_key, ts
), grid AS (
    SELECT k.group_key, t.ts FROM (SELECT DISTINCT group_key FROM aligned) k, (SELECT DISTINCT ts FROM aligned) t
)
, f AS (
    SELECT grid.group_key, grid.ts, coalesce(a, 'NaN'::DOUBLE) AS a, coalesce(b, 'NaN'::DOUBLE) AS b
    FROM grid LEFT JOIN aligned USING (group_key, ts)
), e AS (
    SELECT 'total' AS id, group_key, ts, a + b AS value FROM f
    UNION ALL SELECT 'ratio', group_key, ts, CASE WHEN b <> 0 THEN a / b END FROM f
    UNION ALL SELECT 'diff', group_key, ts, a - b FROM f
)
SELECT id, ts,
       CASE WHEN count(value) < count(*) THEN NULL
            WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE
            ELSE sum(value) END AS value,
       count(*) AS n_series
FROM e GROUP BY id, ts
