WITH totals AS (
    SELECT country, product_sold,
           sum(TRY_CAST(regexp_extract(quantity, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT))::BIGINT AS total_quantity
    FROM call_sales
    GROUP BY country, product_sold
)
SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_quantity DESC, product_sold) AS rank
FROM totals
QUALIFY rank = 1
