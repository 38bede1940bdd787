-- Free memory summed per (dc, env) group and timestamp.
SELECT tags['dc'] AS dc, tags['env'] AS env, ts, sum(value) AS value,
       count(DISTINCT series_key) AS n_series
FROM valid_points
WHERE metric = 'sys.mem.free' AND tags['dc'] IS NOT NULL AND tags['env'] IS NOT NULL
GROUP BY ALL
