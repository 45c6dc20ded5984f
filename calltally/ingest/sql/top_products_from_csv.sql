WITH lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?s)(("([^"\\]|\\.)*"|[^",]*),)+') THEN
        list_transform(
            regexp_extract_all(line_text || ',', '(?s)("([^"\\]|\\.)*"|[^",]*),', 1),
            lambda f: nullif(if(f[1] = '"', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f), '')
        ) END AS fields
    FROM csv_lines
), employees AS (
    SELECT l.file_id, l.line_no,
           l.fields[list_position(h.fields, 'id')] AS id,
           l.fields[list_position(h.fields, 'area')] AS area
    FROM lines l JOIN lines h USING (feed, file_id)
    WHERE feed = 'employee_calls' AND h.line_no = 1 AND l.line_no <> 1
      AND l.line_text <> '' AND l.fields IS NOT NULL
      AND list_has_all(h.fields, ['id', 'area'])
), sales AS (
    SELECT l.file_id, l.line_no,
           l.fields[list_position(h.fields, 'caller_id')] AS caller_id,
           l.fields[list_position(h.fields, 'country')] AS country,
           l.fields[list_position(h.fields, 'product_sold')] AS product_sold,
           l.fields[list_position(h.fields, 'quantity')] AS quantity
    FROM lines l JOIN lines h USING (feed, file_id)
    WHERE feed = 'call_sales' AND h.line_no = 1 AND l.line_no <> 1
      AND l.line_text <> '' AND l.fields IS NOT NULL
      AND list_has_all(h.fields, ['caller_id', 'country', 'product_sold', 'quantity'])
), totals AS (
    SELECT area, product_sold,
           sum(TRY_CAST(regexp_extract(quantity, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT))::BIGINT AS total_quantity
    FROM sales JOIN employees ON caller_id = id
    WHERE country = 'Netherlands'
    GROUP BY area, product_sold
)
SELECT *, row_number() OVER (PARTITION BY area ORDER BY total_quantity DESC, product_sold) AS rank
FROM totals
QUALIFY rank <= 3
