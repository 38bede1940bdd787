-- Per-second rate of each request counter after averaging repeated
-- timestamps; the first point of a series gives no row.
WITH d AS (
    SELECT metric, series_key, ts, avg(value) AS value
    FROM valid_points WHERE metric = 'app.http.requests'
    GROUP BY ALL
), r AS (
    SELECT metric, series_key, ts,
           (value - lag(value) OVER w) / ((epoch_ms(ts) - epoch_ms(lag(ts) OVER w)) / 1000.0) AS rate,
           lag(ts) OVER w AS prev
    FROM d
    WINDOW w AS (PARTITION BY metric, series_key ORDER BY ts)
)
SELECT metric, series_key, ts, rate FROM r WHERE prev IS NOT NULL
