-- Every stored tag key, ranked in byte order.
SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS rank, name
FROM (SELECT DISTINCT unnest(map_keys(tags)) AS name FROM valid_points)
ORDER BY name LIMIT 9999
