-- Inbound byte rates of one week: every series by itself, and per data
-- center at each time with a rate, where other series add their
-- interpolated rate.
WITH d AS (
    SELECT tags['dc'] AS dc, series_key, ts, avg(value) AS value
    FROM valid_points
    WHERE metric = 'sys.net.bytes_in' AND tags['dc'] IS NOT NULL
      AND ts BETWEEN TIMESTAMP '2024-03-04 00:00:00' AND TIMESTAMP '2024-03-11 00:00:00'
    GROUP BY ALL
), p AS (
    SELECT dc, series_key, ts,
           (value - lag(value) OVER w) / ((epoch_ms(ts) - epoch_ms(lag(ts) OVER w)) / 1000.0) AS v
    FROM d
    WINDOW w AS (PARTITION BY series_key ORDER BY ts)
    QUALIFY lag(ts) OVER w IS NOT NULL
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
    SELECT '{"dc":' || to_json(prev.dc) || '}' AS group_key, prev.ts,
        CASE WHEN t0 = prev.ts THEN v0
             ELSE v0 + (v1 - v0) * (epoch_ms(prev.ts) - epoch_ms(t0)) / (epoch_ms(t1) - epoch_ms(t0)) END AS v
    FROM prev JOIN nxt USING (dc, ts, series_key)
)
SELECT 'none' AS aggregator, series_key AS group_key, ts, v AS value, 1 AS n_series FROM p
UNION ALL
SELECT 'sum', group_key, ts, sum(v), count(*) FROM c GROUP BY ALL
UNION ALL
SELECT 'avg', group_key, ts, avg(v), count(*) FROM c GROUP BY ALL
UNION ALL
SELECT 'max', group_key, ts, max(v), count(*) FROM c GROUP BY ALL
