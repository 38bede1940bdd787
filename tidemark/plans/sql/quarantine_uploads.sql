-- Rejected bulk uploads (each upload once), with the first rule broken.
WITH u AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY upload_id) AS rn FROM series_uploads) WHERE rn = 1
), c AS (
    SELECT upload_id, "values", timestamps,
           regexp_replace(metric, '^\s+|\s+$', '', 'g') AS m,
           list_transform(list_filter(tags, lambda p: p.key IS NOT NULL AND p.value IS NOT NULL), lambda p: p.key) AS keys
    FROM u
), r AS (
    SELECT upload_id, CAST(len("values") AS INTEGER) AS n_values,
        CASE WHEN m IS NULL OR m = '' THEN 'metric'
             WHEN len(list_distinct(keys)) <> len(keys) THEN 'tags'
             WHEN len(timestamps) > 0 AND len(timestamps) <> len("values") THEN 'length'
             WHEN len(list_filter(timestamps, lambda t: t IS NULL OR t < 0)) > 0 THEN 'timestamp'
             WHEN len(list_filter("values", lambda v: v IS NULL OR NOT isfinite(v))) > 0 THEN 'value'
        END AS reason
    FROM c
)
SELECT upload_id, reason, n_values FROM r WHERE reason IS NOT NULL
