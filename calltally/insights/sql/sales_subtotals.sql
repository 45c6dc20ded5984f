SELECT (3 - grouping(area) - grouping(country) - grouping(product_sold))::INTEGER AS depth,
       area, country, product_sold, count(*) AS sale_rows, count(DISTINCT caller_id) AS callers,
       sum(TRY_CAST(regexp_extract(quantity, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT))::BIGINT AS total_quantity
FROM call_sales JOIN employee_calls ON caller_id = id
GROUP BY ROLLUP (area, country, product_sold)
HAVING count(*) > 0
