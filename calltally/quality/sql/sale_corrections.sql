WITH texts AS (
    SELECT DISTINCT sale_id, make_timestamp(epoch_us(received_at)) AS received_at,
           unnest(['caller_id', 'company', 'country', 'product_sold', 'quantity', 'age', 'sold_at']) AS column_name,
           unnest([caller_id::VARCHAR, company, country, product_sold, quantity, age,
                   strftime(make_timestamp(epoch_us(sold_at)), '%Y-%m-%dT%H:%M:%S.%fZ')]) AS new_value
    FROM call_sales
)
SELECT sale_id, received_at, column_name, lag(new_value) OVER in_time AS old_value, new_value
FROM texts
WINDOW in_time AS (PARTITION BY sale_id, column_name ORDER BY received_at)
QUALIFY row_number() OVER in_time > 1 AND old_value IS DISTINCT FROM new_value
