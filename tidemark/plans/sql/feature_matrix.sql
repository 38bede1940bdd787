-- Hourly averages of the gateway's CPU, memory and load series as one
-- feature list per hour (NaN where a series has no point), every hour from
-- the first to the last bucket, series in (metric, series_key) order.
WITH d AS (
    SELECT metric, series_key,
           make_timestamp((epoch_ms(ts) - epoch_ms(ts) % 3600000) * 1000) AS bucket, avg(value) AS v
    FROM valid_points
    WHERE metric IN ('sys.cpu.user', 'sys.mem.used', 'sys.load.1m') AND tags['host'] = 'edge-gw-01'
    GROUP BY ALL
), s AS (
    SELECT metric, series_key, row_number() OVER (ORDER BY metric, series_key) - 1 AS idx
    FROM (SELECT DISTINCT metric, series_key FROM d)
), hours AS (
    SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 HOUR)) AS ts FROM d
), grid AS (
    SELECT h.ts, s.idx, s.metric, s.series_key FROM hours h, s
)
SELECT g.ts,
       list(coalesce(d.v, 'NaN'::DOUBLE) ORDER BY g.idx) AS features,
       list(g.metric || ' ' || g.series_key ORDER BY g.idx) AS names
FROM grid g LEFT JOIN d ON d.metric = g.metric AND d.series_key = g.series_key AND d.bucket = g.ts
GROUP BY g.ts
