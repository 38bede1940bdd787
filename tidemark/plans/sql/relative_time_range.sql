-- Load points from 36 hours before a fixed now up to now.
SELECT metric, series_key, ts, value
FROM valid_points
WHERE metric = 'sys.load.1m'
  AND ts BETWEEN TIMESTAMP '2024-03-27 12:00:00' AND TIMESTAMP '2024-03-29 00:00:00'
