-- The valid collector points, normalized: trimmed metric, UTC time from an
-- epoch in seconds or milliseconds, double value, tag map of the complete
-- pairs sorted by key, canonical series key and UTC day; tag_order lists
-- the keys of the complete pairs in the order they were sent.
WITH raw AS (
    SELECT
        request_id, received_at,
        regexp_replace(metric, '^\s+|\s+$', '', 'g') AS m,
        ts AS raw_ts,
        CASE WHEN abs(ts) >= 10000000000 THEN ts
             WHEN abs(ts) <= 253402300799 THEN ts * 1000 END AS ms,
        regexp_replace(value, '^\s+|\s+$', '', 'g') AS v,
        list_filter(coalesce(tags, []), lambda p: p.key IS NOT NULL AND p.value IS NOT NULL) AS pairs
    FROM points
), checked AS (
    SELECT *,
        CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(v AS DOUBLE) END AS num
    FROM raw
)
SELECT
    m AS metric,
    make_timestamp(ms * 1000) AS ts,
    num AS value,
    CASE WHEN len(pairs) = 0 THEN MAP {}::MAP(VARCHAR, VARCHAR)
         WHEN len(list_distinct(list_transform(pairs, lambda p: p.key))) = len(pairs)
         THEN map_from_entries(list_sort(pairs)) END AS tags,
    '{' || array_to_string(list_transform(list_sort(pairs), lambda p: to_json(p.key) || ':' || to_json(p.value)), ',') || '}' AS series_key,
    CAST(make_timestamp(ms * 1000) AS DATE) AS day,
    request_id,
    received_at,
    list_transform(pairs, lambda p: p.key) AS tag_order
FROM checked
WHERE m IS NOT NULL AND m <> ''
  AND raw_ts IS NOT NULL AND raw_ts >= 0 AND ms IS NOT NULL AND ms <= 253402300799999
  AND num IS NOT NULL AND isfinite(num)
  AND len(list_distinct(list_transform(pairs, lambda p: p.key))) = len(pairs)
