WITH latest AS (
    SELECT * FROM call_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC) = 1
), totals AS (
    SELECT country, product_sold, count(*) AS sale_count,
           sum(TRY_CAST(regexp_extract(quantity, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT))::BIGINT AS total_quantity
    FROM latest
    GROUP BY country, product_sold
)
SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_quantity DESC, product_sold) AS rank
FROM totals
