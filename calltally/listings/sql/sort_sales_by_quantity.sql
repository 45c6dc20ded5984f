WITH sales AS (
    SELECT TRY_CAST(regexp_extract(quantity, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS quantity, sale_id, product_sold
    FROM call_sales
)
SELECT row_number() OVER (ORDER BY quantity DESC, sale_id, product_sold) AS sort_position, *
FROM sales
