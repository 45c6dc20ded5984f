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
           l.fields[list_position(h.fields, 'name')] AS name,
           l.fields[list_position(h.fields, 'address')] AS address,
           l.fields[list_position(h.fields, 'sales_amount')] AS sales_amount
    FROM lines l JOIN lines h USING (feed, file_id)
    WHERE feed = 'employee_sales' AND h.line_no = 1 AND l.line_no <> 1
      AND l.line_text <> '' AND l.fields IS NOT NULL
      AND list_has_all(h.fields, ['id', 'name', 'address', 'sales_amount'])
)
SELECT * FROM texts
