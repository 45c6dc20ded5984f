WITH lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?s)(("([^"\\]|\\.)*"|[^",]*),)+') THEN
        list_transform(
            regexp_extract_all(line_text || ',', '(?s)("([^"\\]|\\.)*"|[^",]*),', 1),
            lambda f: nullif(if(f[1] = '"', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f), '')
        ) END AS fields
    FROM csv_lines
), texts AS (
    SELECT l.file_id, l.line_no,
           l.fields[list_position(h.fields, 'id')] AS id,
           l.fields[list_position(h.fields, 'area')] AS area,
           l.fields[list_position(h.fields, 'calls_made')] AS calls_made,
           l.fields[list_position(h.fields, 'calls_successful')] AS calls_successful
    FROM lines l JOIN lines h USING (feed, file_id)
    WHERE feed = 'employee_calls' AND h.line_no = 1 AND l.line_no <> 1
      AND l.line_text <> '' AND l.fields IS NOT NULL
      AND list_has_all(h.fields, ['id', 'area', 'calls_made', 'calls_successful'])
)
SELECT file_id, line_no, TRY_CAST(regexp_extract(id, '^ *[+-]?[0-9]{1,18} *$') AS BIGINT) AS id, area,
       TRY_CAST(regexp_extract(calls_made, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS calls_made,
       TRY_CAST(regexp_extract(calls_successful, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS calls_successful
FROM texts
