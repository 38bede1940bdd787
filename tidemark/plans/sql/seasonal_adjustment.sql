-- Trend, season and adjusted values of the wide-CSV series.
WITH vals AS (
    SELECT metric, column_no, min(series) AS series, ts, avg(value) AS value FROM wide_points GROUP BY metric, column_no, ts
), kinds AS (
    SELECT metric, column_no, CASE WHEN bool_and(month(ts) IN (1, 4, 7, 10)) THEN 4 ELSE 12 END AS m FROM vals GROUP BY ALL
), near AS (
    SELECT v.metric, v.column_no, v.ts, m, count(*) AS n,
           sum(CASE WHEN abs(datediff('month', v.ts, o.ts)) = 6 THEN o.value / 2 ELSE o.value END) AS total
    FROM vals v JOIN kinds USING (metric, column_no) JOIN vals o USING (metric, column_no)
    WHERE abs(datediff('month', v.ts, o.ts)) <= 6
    GROUP BY v.metric, v.column_no, v.ts, m
), trends AS (
    SELECT v.*, m, CASE WHEN n = m + 1 THEN total / m END AS trend FROM vals v JOIN near USING (metric, column_no, ts)
), means AS (
    SELECT metric, column_no, month(ts) AS position, m, avg(value - trend) AS mean
    FROM trends WHERE trend IS NOT NULL GROUP BY ALL
), shifts AS (
    SELECT metric, column_no, avg(mean) AS shift FROM means GROUP BY metric, column_no, m HAVING count(*) = m
)
SELECT t.metric, t.column_no, series, ts, value, trend, mean - shift AS season, value - (mean - shift) AS adjusted
FROM trends t LEFT JOIN shifts s ON s.metric = t.metric AND s.column_no = t.column_no
LEFT JOIN means p ON p.metric = t.metric AND p.column_no = t.column_no AND p.position = month(ts)
