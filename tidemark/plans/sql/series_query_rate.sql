-- Per-second rates of every inbound-bytes series over three days, summed
-- per data center and timestamp.
WITH d AS (
    SELECT tags['dc'] AS dc, series_key, ts, avg(value) AS value
    FROM valid_points
    WHERE metric = 'sys.net.bytes_in' AND tags['dc'] IS NOT NULL
      AND ts BETWEEN TIMESTAMP '2024-03-05 00:00:00' AND TIMESTAMP '2024-03-08 00:00:00'
    GROUP BY ALL
), r AS (
    SELECT dc, ts,
           (value - lag(value) OVER w) / ((epoch_ms(ts) - epoch_ms(lag(ts) OVER w)) / 1000.0) AS rate,
           lag(ts) OVER w AS prev
    FROM d WINDOW w AS (PARTITION BY dc, series_key ORDER BY ts)
)
SELECT dc, ts, sum(rate) AS value FROM r WHERE prev IS NOT NULL GROUP BY ALL
