WITH sales AS (
    SELECT sale_id, make_timestamp(epoch_us(received_at)) AS received_at, caller_id, product_sold,
           TRY_CAST(regexp_extract(quantity, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS quantity
    FROM call_sales
), quartiles AS (
    SELECT product_sold, quantile_disc(quantity, 0.25) AS low, quantile_disc(quantity, 0.5) AS usual_quantity,
           quantile_disc(quantity, 0.75) AS high
    FROM sales
    WHERE quantity > 0
    GROUP BY product_sold
)
SELECT sales.*, usual_quantity, high + 6 * greatest(high - low, 1) AS upper_limit
FROM sales JOIN quartiles ON sales.product_sold IS NOT DISTINCT FROM quartiles.product_sold
WHERE quantity > upper_limit
