-- Hours far from a series' median level at that hour of the day.
WITH levels AS (
    SELECT metric, series_key, date_trunc('hour', ts) AS hour, avg(value) AS level FROM valid_points GROUP BY ALL
), apart AS (
    SELECT *, median(level) OVER (PARTITION BY metric, series_key, hour(hour)) AS usual FROM levels
), spreads AS (
    SELECT metric, series_key, median(abs(level - usual)) AS spread FROM apart GROUP BY ALL
)
SELECT metric, series_key, hour, level, usual, 0.6745 * (level - usual) / spread AS score
FROM apart JOIN spreads USING (metric, series_key)
WHERE spread > 1e-12 * abs(usual) AND abs(0.6745 * (level - usual) / spread) > 3.5
