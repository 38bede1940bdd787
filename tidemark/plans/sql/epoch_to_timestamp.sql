-- Every distinct raw epoch with the unit it is read in and its UTC time.
WITH e AS (SELECT ts AS raw, count(*) AS n_rows FROM points WHERE ts IS NOT NULL GROUP BY ts),
m AS (
    SELECT *, CASE WHEN abs(raw) >= 10000000000 THEN 'ms' ELSE 's' END AS unit,
           CASE WHEN abs(raw) >= 10000000000 THEN raw WHEN abs(raw) <= 253402300799 THEN raw * 1000 END AS ms
    FROM e
)
SELECT raw, unit, CASE WHEN raw >= 0 AND ms <= 253402300799999 THEN make_timestamp(ms * 1000) END AS ts_utc, n_rows
FROM m
