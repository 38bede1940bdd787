-- Stored metric names starting with 'sys.', ranked in byte order.
SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS rank, name
FROM (SELECT DISTINCT metric AS name FROM valid_points WHERE starts_with(metric, 'sys.'))
ORDER BY name LIMIT 9999
