-- Series of host edge-gw-01 in env prod, with their point counts.
SELECT metric, series_key, count(*) AS n_points
FROM valid_points
WHERE tags['host'] = 'edge-gw-01' AND tags['env'] = 'prod'
GROUP BY ALL
