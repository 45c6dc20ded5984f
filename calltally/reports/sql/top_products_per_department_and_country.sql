WITH totals AS (
    SELECT country, area, product_sold,
           sum(TRY_CAST(regexp_extract(quantity, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT))::BIGINT AS total_quantity
    FROM call_sales JOIN employee_calls ON caller_id = id
    GROUP BY country, area, product_sold
)
SELECT *, row_number() OVER (PARTITION BY country, area ORDER BY total_quantity DESC, product_sold) AS rank
FROM totals
QUALIFY rank <= 3
