WITH lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?s)(("([^"\\]|\\.)*"|[^",]*),)+') THEN
        list_transform(
            regexp_extract_all(line_text || ',', '(?s)("([^"\\]|\\.)*"|[^",]*),', 1),
            lambda f: nullif(if(f[1] = '"', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f), '')
        ) END AS fields
    FROM csv_lines
), usable AS (
    SELECT feed, file_id, len(fields) AS width
    FROM lines
    WHERE line_no = 1 AND list_has_all(fields, CASE feed
        WHEN 'employee_calls' THEN ['id', 'area', 'calls_made', 'calls_successful']
        WHEN 'employee_sales' THEN ['id', 'name', 'address', 'sales_amount']
        WHEN 'call_sales' THEN ['caller_id', 'country', 'product_sold', 'quantity', 'age'] END)
), judged AS (
    SELECT feed, file_id, width IS NOT NULL AS header_ok,
           CASE WHEN line_no = 1 THEN 'header' WHEN line_text = '' THEN 'empty' WHEN fields IS NULL THEN 'broken'
                WHEN len(fields) < width THEN 'short' WHEN len(fields) > width THEN 'long' ELSE 'good' END AS kind
    FROM lines LEFT JOIN usable USING (feed, file_id)
)
SELECT feed, file_id, header_ok, count(*) FILTER (kind <> 'header') AS data_lines,
       CASE WHEN header_ok THEN count(*) FILTER (kind = 'empty') END AS empty_lines,
       CASE WHEN header_ok THEN count(*) FILTER (kind = 'broken') END AS broken_lines,
       CASE WHEN header_ok THEN count(*) FILTER (kind = 'short') END AS short_lines,
       CASE WHEN header_ok THEN count(*) FILTER (kind = 'long') END AS long_lines,
       CASE WHEN header_ok THEN count(*) FILTER (kind = 'good') END AS good_lines
FROM judged
GROUP BY feed, file_id, header_ok
