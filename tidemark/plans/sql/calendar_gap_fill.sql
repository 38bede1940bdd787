-- Monthly, quarterly and yearly averages of every wide-CSV series, with every
-- period from the first to the last of its file.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM csv_lines
), fields AS (
    SELECT file_name, line_no,
           list_transform(string_split(line, ','), lambda f:
               CASE WHEN len(regexp_replace(f, '^\s+|\s+$', '', 'g')) >= 2
                     AND starts_with(regexp_replace(f, '^\s+|\s+$', '', 'g'), '"')
                     AND ends_with(regexp_replace(f, '^\s+|\s+$', '', 'g'), '"')
                    THEN substr(regexp_replace(f, '^\s+|\s+$', '', 'g'), 2, len(regexp_replace(f, '^\s+|\s+$', '', 'g')) - 2)
                    ELSE regexp_replace(f, '^\s+|\s+$', '', 'g') END) AS fields,
           line
    FROM lines
), header AS (
    SELECT file_name, fields AS header FROM fields WHERE line_no = 1
), data AS (
    SELECT f.file_name, f.line_no, f.fields, h.header
    FROM fields f JOIN header h USING (file_name)
    WHERE f.line_no > 1 AND f.line <> ''
), cells AS (
    SELECT file_name, line_no, header, CASE WHEN regexp_full_match(fields[1], '[0-9]{4}M(0[1-9]|1[0-2])')
                 THEN make_timestamp(CAST(substr(fields[1], 1, 4) AS INTEGER), CAST(substr(fields[1], 6, 2) AS INTEGER), 1, 0, 0, 0)
            WHEN regexp_full_match(fields[1], '[0-9]{4}Q[1-4]')
                 THEN make_timestamp(CAST(substr(fields[1], 1, 4) AS INTEGER), CAST(substr(fields[1], 6, 1) AS INTEGER) * 3 - 2, 1, 0, 0, 0)
       END AS ts, unnest(range(2, len(fields) + 1)) AS column_no, fields
    FROM data
), pts AS (
    SELECT regexp_replace(file_name, '\.csv$', '') AS metric,
           header[column_no] AS series,
           CAST(line_no AS INTEGER) AS line_no, CAST(column_no AS INTEGER) AS column_no, ts,
           CASE WHEN regexp_full_match(fields[column_no], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(fields[column_no] AS DOUBLE))
                THEN TRY_CAST(fields[column_no] AS DOUBLE) END AS value
    FROM cells
    WHERE ts IS NOT NULL
)
, ok AS (SELECT * FROM pts WHERE series IS NOT NULL AND series <> '' AND value IS NOT NULL)
, found AS (
    SELECT metric, series, u.unit, date_trunc(u.unit, ts) AS bucket, avg(value) AS value, count(*) AS n
    FROM ok, (VALUES ('month'), ('quarter'), ('year')) u(unit)
    GROUP BY ALL
), spans AS (
    SELECT metric, unit, unnest(generate_series(min(bucket), max(bucket),
           CASE unit WHEN 'month' THEN INTERVAL 1 MONTH WHEN 'quarter' THEN INTERVAL 3 MONTH ELSE INTERVAL 1 YEAR END)) AS bucket
    FROM found GROUP BY metric, unit
), grid AS (
    SELECT s.metric, k.series, s.unit, s.bucket
    FROM spans s JOIN (SELECT DISTINCT metric, series FROM ok) k USING (metric)
)
SELECT metric, series, unit, bucket, value, coalesce(n, 0) AS n_points
FROM grid LEFT JOIN found USING (metric, series, unit, bucket)
