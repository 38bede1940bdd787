-- Idle CPU points of two days, as written.
SELECT metric, series_key, tags, ts, value
FROM valid_points
WHERE metric = 'sys.cpu.idle'
  AND ts BETWEEN TIMESTAMP '2024-03-10 00:00:00' AND TIMESTAMP '2024-03-12 00:00:00'
