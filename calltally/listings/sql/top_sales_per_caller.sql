WITH sales AS (
    SELECT * REPLACE (TRY_CAST(regexp_extract(quantity, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS quantity)
    FROM call_sales
)
SELECT caller_id, sale_id, company, product_sold, quantity,
       row_number() OVER (PARTITION BY caller_id ORDER BY quantity DESC, sale_id, received_at) AS rank
FROM sales
QUALIFY rank <= 2
