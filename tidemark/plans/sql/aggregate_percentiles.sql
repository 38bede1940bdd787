-- Latency percentiles across series per timestamp, linearly interpolated.
SELECT ts, count(*) AS n,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS p75,
       quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.95) AS p95,
       quantile_cont(value, 0.99) AS p99
FROM valid_points
WHERE metric = 'app.http.latency_ms'
GROUP BY ts
