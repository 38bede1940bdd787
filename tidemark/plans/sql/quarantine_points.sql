-- Rejected raw points as sent, with the first rule each breaks.
WITH raw AS (
    SELECT *,
        regexp_replace(metric, '^\s+|\s+$', '', 'g') AS m,
        CASE WHEN abs(ts) >= 10000000000 THEN ts
             WHEN abs(ts) <= 253402300799 THEN ts * 1000 END AS ms,
        regexp_replace(value, '^\s+|\s+$', '', 'g') AS v,
        list_transform(list_filter(coalesce(tags, []), lambda p: p.key IS NOT NULL AND p.value IS NOT NULL), lambda p: p.key) AS keys
    FROM points
), checked AS (
    SELECT *,
        CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(v AS DOUBLE) END AS num
    FROM raw
), reasoned AS (
    SELECT request_id, received_at, metric, ts, value,
        CASE WHEN m IS NULL OR m = '' THEN 'metric'
             WHEN ts IS NULL OR ts < 0 OR ms IS NULL OR ms > 253402300799999 THEN 'ts'
             WHEN num IS NULL OR NOT isfinite(num) THEN 'value'
             WHEN len(list_distinct(keys)) <> len(keys) THEN 'tags'
        END AS reason
    FROM checked
)
SELECT * FROM reasoned WHERE reason IS NOT NULL
