-- Intervals between neighbouring times over three times the series' median.
WITH times AS (
    SELECT DISTINCT metric, series_key, ts FROM valid_points
), steps AS (
    SELECT metric, series_key, lag(ts) OVER w AS gap_start, ts AS gap_end, epoch_ms(ts) - epoch_ms(lag(ts) OVER w) AS ms
    FROM times WINDOW w AS (PARTITION BY metric, series_key ORDER BY ts)
), usual AS (
    SELECT metric, series_key, median(ms) AS usual FROM steps WHERE ms IS NOT NULL GROUP BY ALL
)
SELECT metric, series_key, gap_start, gap_end, ms / 1000.0 AS gap_seconds, usual / 1000.0 AS usual_seconds
FROM steps JOIN usual USING (metric, series_key) WHERE ms > 3 * usual
