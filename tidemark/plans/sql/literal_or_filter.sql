-- Used-memory series of dc ams1 or fra2, env prod, any host.
SELECT metric, series_key,
       '{"dc":' || to_json(tags['dc']) || ',"env":' || to_json(tags['env']) || ',"host":' || to_json(tags['host']) || '}' AS group_key,
       count(*) AS n_points
FROM valid_points
WHERE metric = 'sys.mem.used' AND tags['dc'] IN ('ams1', 'fra2') AND tags['env'] = 'prod'
  AND tags['host'] IS NOT NULL
GROUP BY ALL
