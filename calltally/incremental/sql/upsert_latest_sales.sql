WITH latest AS (
    SELECT * FROM call_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC) = 1
)
SELECT sale_id, caller_id, company, country, product_sold, quantity, age,
       make_timestamp(epoch_us(sold_at)) AS sold_at, make_timestamp(epoch_us(received_at)) AS received_at
FROM latest
