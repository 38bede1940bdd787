-- Hourly error sums per series over one day, every hour present, empty
-- hours filled with zero.
WITH sel AS (
    SELECT metric, series_key,
           make_timestamp((epoch_ms(ts) - epoch_ms(ts) % 3600000) * 1000) AS bucket, value
    FROM valid_points
    WHERE metric = 'app.http.errors'
      AND ts BETWEEN TIMESTAMP '2024-03-15 00:00:00' AND TIMESTAMP '2024-03-16 00:00:00'
), sums AS (
    SELECT metric, series_key, bucket, sum(value) AS value FROM sel GROUP BY ALL
), grid AS (
    SELECT s.metric, s.series_key, b.bucket
    FROM (SELECT DISTINCT metric, series_key FROM sel) s,
         (SELECT unnest(generate_series(TIMESTAMP '2024-03-15 00:00:00', TIMESTAMP '2024-03-16 00:00:00', INTERVAL 1 HOUR)) AS bucket) b
)
SELECT g.metric, g.series_key, g.bucket, coalesce(s.value, 0.0) AS value, s.value IS NULL AS filled
FROM grid g LEFT JOIN sums s USING (metric, series_key, bucket)
