-- Hourly power of two selections of hosts and their ratio, zero-filled.
WITH p AS (
    SELECT CASE WHEN tags['dc'] = 'ams1' AND tags['env'] = 'prod' THEN 'a'
                WHEN tags['dc'] IN ('fra2', 'iad3') THEN 'b' END AS operand,
           series_key, date_trunc('hour', ts) AS ts, avg(value) AS value
    FROM valid_points
    WHERE metric = 'power.draw.watts'
      AND ts BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-29 00:00:00'
    GROUP BY ALL
), s AS (
    SELECT ts, sum(value) FILTER (WHERE operand = 'a') AS a, sum(value) FILTER (WHERE operand = 'b') AS b
    FROM p WHERE operand IS NOT NULL GROUP BY ts
), hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-03-01 00:00:00', TIMESTAMP '2024-03-29 00:00:00', INTERVAL 1 HOUR)) AS ts
    WHERE EXISTS (FROM s)
)
SELECT ts, coalesce(a, 0.0) AS a, coalesce(b, 0.0) AS b,
       CASE WHEN coalesce(b, 0.0) <> 0 THEN coalesce(a, 0.0) / b END AS ratio
FROM hours LEFT JOIN s USING (ts)
