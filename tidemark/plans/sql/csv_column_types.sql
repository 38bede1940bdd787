-- The type a header-and-infer CSV read gives every column of every file.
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
)
, cells AS (
    SELECT file_name, unnest(range(1, len(header) + 1)) AS column_no, header, fields FROM data
), typed AS (
    SELECT file_name, column_no, header[column_no] AS name, fields[column_no] AS cell,
           fields[column_no] IS NOT NULL AND fields[column_no] NOT IN ('', '-') AS present
    FROM cells
), flags AS (
    SELECT *,
        CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN TRY_CAST(cell AS BIGINT) END AS as_long,
        CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN isfinite(TRY_CAST(cell AS DOUBLE)) END AS is_number
    FROM typed
), cols AS (
    SELECT file_name, column_no, any_value(name) AS name,
           sum(CAST(present AS BIGINT)) AS n_present, sum(CAST(NOT present AS BIGINT)) AS n_missing,
           bool_and(NOT present OR (as_long IS NOT NULL AND as_long BETWEEN -2147483648 AND 2147483647)) AS all_int,
           bool_and(NOT present OR as_long IS NOT NULL) AS all_bigint,
           bool_and(NOT present OR coalesce(is_number, false)) AS all_double
    FROM flags GROUP BY file_name, column_no
)
SELECT file_name, CAST(column_no AS INTEGER) AS column_no, name,
       CASE WHEN n_present = 0 THEN 'string' WHEN all_int THEN 'int' WHEN all_bigint THEN 'bigint'
            WHEN all_double THEN 'double' ELSE 'string' END AS type,
       n_present, n_missing
FROM cols
