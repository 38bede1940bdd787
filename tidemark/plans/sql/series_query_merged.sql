-- Bytes in and bytes out of the gateway over one day merged into one
-- series by adding values at equal timestamps.
SELECT ts, sum(value) AS value
FROM valid_points
WHERE metric IN ('sys.net.bytes_in', 'sys.net.bytes_out') AND tags['host'] = 'edge-gw-01'
  AND ts BETWEEN TIMESTAMP '2024-03-12 00:00:00' AND TIMESTAMP '2024-03-13 00:00:00'
GROUP BY ts
