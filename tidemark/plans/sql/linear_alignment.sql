-- UPS charge per data center over half a day: at every time of a group,
-- each series adds its own value or its linear interpolation between its
-- nearest earlier and later points (nothing when one side is missing).
WITH p AS (
    SELECT tags['dc'] AS dc, series_key, ts, avg(value) AS v
    FROM valid_points
    WHERE metric = 'power.ups.charge_pct' AND tags['dc'] IS NOT NULL
      AND ts BETWEEN TIMESTAMP '2024-03-18 00:00:00' AND TIMESTAMP '2024-03-18 12:00:00'
    GROUP BY ALL
), grid AS (
    SELECT t.dc, t.ts, s.series_key
    FROM (SELECT DISTINCT dc, ts FROM p) t
    JOIN (SELECT DISTINCT dc, series_key FROM p) s USING (dc)
), prev AS (
    SELECT g.dc, g.ts, g.series_key, b.ts AS t0, b.v AS v0
    FROM grid g ASOF JOIN p b ON g.dc = b.dc AND g.series_key = b.series_key AND g.ts >= b.ts
), nxt AS (
    SELECT g.dc, g.ts, g.series_key, b.ts AS t1, b.v AS v1
    FROM grid g ASOF JOIN p b ON g.dc = b.dc AND g.series_key = b.series_key AND g.ts <= b.ts
), c AS (
    SELECT prev.dc, prev.ts,
        CASE WHEN t0 = prev.ts THEN v0
             ELSE v0 + (v1 - v0) * (epoch_ms(prev.ts) - epoch_ms(t0)) / (epoch_ms(t1) - epoch_ms(t0)) END AS contribution
    FROM prev JOIN nxt USING (dc, ts, series_key)
)
SELECT dc, ts, sum(contribution) AS value, count(*) AS n_series FROM c GROUP BY ALL
