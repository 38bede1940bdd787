-- The five smallest stored tag values starting with 'edge-'.
SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS rank, name
FROM (SELECT DISTINCT v AS name FROM (SELECT unnest(map_values(tags)) AS v FROM valid_points)
      WHERE starts_with(v, 'edge-'))
ORDER BY name LIMIT 5
