-- All user-CPU series combined per timestamp with each basic aggregator.
SELECT ts, sum(value) AS sum, min(value) AS min, max(value) AS max, avg(value) AS avg,
       count(*) AS count, stddev_pop(value) AS dev
FROM valid_points
WHERE metric = 'sys.cpu.user'
  AND ts BETWEEN TIMESTAMP '2024-03-06 00:00:00' AND TIMESTAMP '2024-03-07 00:00:00'
GROUP BY ts
