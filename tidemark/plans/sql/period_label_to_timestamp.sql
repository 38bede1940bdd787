-- Distinct period labels of the wide CSV files with their period and start.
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
, labels AS (
    SELECT DISTINCT fields[1] AS label FROM fields WHERE line_no > 1 AND fields[1] IS NOT NULL AND fields[1] <> ''
)
SELECT label,
       CASE WHEN regexp_full_match(label, '[0-9]{4}M(0[1-9]|1[0-2])') THEN 'month'
            WHEN regexp_full_match(label, '[0-9]{4}Q[1-4]') THEN 'quarter' END AS period,
       CASE WHEN regexp_full_match(label, '[0-9]{4}M(0[1-9]|1[0-2])')
                 THEN make_timestamp(CAST(substr(label, 1, 4) AS INTEGER), CAST(substr(label, 6, 2) AS INTEGER), 1, 0, 0, 0)
            WHEN regexp_full_match(label, '[0-9]{4}Q[1-4]')
                 THEN make_timestamp(CAST(substr(label, 1, 4) AS INTEGER), CAST(substr(label, 6, 1) AS INTEGER) * 3 - 2, 1, 0, 0, 0)
       END AS ts
FROM labels
