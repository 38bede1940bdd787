-- Accepted bulk uploads (each upload once) as one point per value
-- position, stamped at submission time when no timestamps were sent.
WITH u AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY upload_id) AS rn FROM series_uploads) WHERE rn = 1
), c AS (
    SELECT upload_id, "values", timestamps, submitted_at,
           regexp_replace(metric, '^\s+|\s+$', '', 'g') AS m,
           list_filter(tags, lambda p: p.key IS NOT NULL AND p.value IS NOT NULL) AS pairs
    FROM u
), ok AS (
    SELECT * FROM c
    WHERE m IS NOT NULL AND m <> ''
      AND len(list_distinct(list_transform(pairs, lambda p: p.key))) = len(pairs)
      AND NOT (len(timestamps) > 0 AND len(timestamps) <> len("values"))
      AND len(list_filter(timestamps, lambda t: t IS NULL OR t < 0)) = 0
      AND len(list_filter("values", lambda v: v IS NULL OR NOT isfinite(v))) = 0
), pos AS (
    SELECT *, unnest(range(len("values"))) AS pos FROM ok
)
SELECT upload_id, CAST(pos AS INTEGER) AS pos, m AS metric,
       '{' || array_to_string(list_transform(list_sort(pairs), lambda p: to_json(p.key) || ':' || to_json(p.value)), ',') || '}' AS series_key,
       CASE WHEN len(timestamps) = 0 THEN make_timestamp(epoch_us(submitted_at) // 1000 * 1000)
            WHEN abs(timestamps[pos + 1]) >= 10000000000 THEN make_timestamp(timestamps[pos + 1] * 1000)
            ELSE make_timestamp(timestamps[pos + 1] * 1000000) END AS ts,
       "values"[pos + 1] AS value
FROM pos
