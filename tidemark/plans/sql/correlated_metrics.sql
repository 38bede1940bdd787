-- Correlation of the hourly levels of every two metrics of a host.
WITH levels AS (
    SELECT tags['host'] AS host, metric, date_trunc('hour', ts) AS hour, avg(value) AS level
    FROM valid_points WHERE tags['host'] IS NOT NULL GROUP BY ALL
)
SELECT host, a.metric AS metric_a, b.metric AS metric_b, count(*) AS n_hours,
       CASE WHEN max(a.level) - min(a.level) > 1e-12 * max(abs(a.level)) AND max(b.level) - min(b.level) > 1e-12 * max(abs(b.level))
            THEN corr(a.level, b.level) END AS correlation
FROM levels a JOIN levels b USING (host, hour)
WHERE a.metric < b.metric
GROUP BY ALL HAVING count(*) >= 3
