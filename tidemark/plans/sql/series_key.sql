-- Every series with its points and the number of distinct tag orders it
-- arrived in.
SELECT metric, series_key, count(*) AS n_points, CAST(count(DISTINCT tag_order) AS INTEGER) AS n_orders
FROM valid_points GROUP BY metric, series_key
