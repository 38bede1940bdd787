-- Every distinct raw value text with its trimmed form and parsed number.
WITH v AS (
    SELECT value AS raw, regexp_replace(value, '^\s+|\s+$', '', 'g') AS trimmed, count(*) AS n_rows
    FROM points WHERE value IS NOT NULL GROUP BY value
), n AS (
    SELECT *, CASE WHEN regexp_full_match(trimmed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN TRY_CAST(trimmed AS DOUBLE) END AS x
    FROM v
)
SELECT raw, trimmed, CASE WHEN isfinite(x) THEN x END AS number, coalesce(isfinite(x), false) AS valid, n_rows
FROM n
