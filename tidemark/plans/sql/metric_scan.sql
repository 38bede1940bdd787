-- Power draw of dc fra2 over one week.
SELECT metric, series_key, tags, ts, value
FROM valid_points
WHERE metric = 'power.draw.watts' AND tags['dc'] = 'fra2'
  AND ts BETWEEN TIMESTAMP '2024-03-02 00:00:00' AND TIMESTAMP '2024-03-09 00:00:00'
