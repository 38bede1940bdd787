-- Daily cache hits and misses per data center on every day of the span,
-- zero-filled, with the hit ratio.
WITH d AS (
    SELECT metric, tags['dc'] AS dc, date_trunc('day', ts) AS day, sum(value) AS value
    FROM valid_points
    WHERE metric IN ('app.cache.hits', 'app.cache.misses') AND tags['dc'] IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT k.dc, t.day
    FROM (SELECT DISTINCT dc FROM d) k,
         (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM d) t
), a AS (
    SELECT dc, day,
           sum(value) FILTER (WHERE metric = 'app.cache.hits') AS h,
           sum(value) FILTER (WHERE metric = 'app.cache.misses') AS m
    FROM d GROUP BY dc, day
)
SELECT grid.dc, grid.day, coalesce(h, 0.0) AS hits, coalesce(m, 0.0) AS misses,
       CASE WHEN coalesce(h, 0.0) + coalesce(m, 0.0) <> 0
            THEN coalesce(h, 0.0) / (coalesce(h, 0.0) + coalesce(m, 0.0)) END AS ratio
FROM grid LEFT JOIN a USING (dc, day)
