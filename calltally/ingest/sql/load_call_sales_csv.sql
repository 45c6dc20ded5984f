WITH lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?s)(("([^"\\]|\\.)*"|[^",]*),)+') THEN
        list_transform(
            regexp_extract_all(line_text || ',', '(?s)("([^"\\]|\\.)*"|[^",]*),', 1),
            lambda f: nullif(if(f[1] = '"', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f), '')
        ) END AS fields
    FROM csv_lines
), texts AS (
    SELECT l.file_id, l.line_no,
           l.fields[list_position(h.fields, 'sale_id')] AS sale_id,
           l.fields[list_position(h.fields, 'caller_id')] AS caller_id,
           l.fields[list_position(h.fields, 'company')] AS company,
           l.fields[list_position(h.fields, 'country')] AS country,
           l.fields[list_position(h.fields, 'product_sold')] AS product_sold,
           l.fields[list_position(h.fields, 'quantity')] AS quantity,
           l.fields[list_position(h.fields, 'age')] AS age
    FROM lines l JOIN lines h USING (feed, file_id)
    WHERE feed = 'call_sales' AND h.line_no = 1 AND l.line_no <> 1
      AND l.line_text <> '' AND l.fields IS NOT NULL
      AND list_has_all(h.fields, ['caller_id', 'country', 'product_sold', 'quantity', 'age'])
), typed AS (
    SELECT file_id, line_no,
           TRY_CAST(regexp_extract(texts.sale_id, '^ *[+-]?[0-9]{1,18} *$') AS BIGINT) AS sale_id,
           TRY_CAST(regexp_extract(texts.caller_id, '^ *[+-]?[0-9]{1,18} *$') AS BIGINT) AS caller_id,
           company, country, product_sold,
           TRY_CAST(regexp_extract(texts.quantity, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS quantity,
           TRY_CAST(regexp_extract(texts.age, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT)::INTEGER AS age,
           list_count([texts.sale_id, texts.caller_id, texts.quantity, texts.age]) AS filled
    FROM texts
)
SELECT * EXCLUDE (filled), (filled - list_count([sale_id, caller_id, quantity, age]))::INTEGER AS unreadable_fields
FROM typed
