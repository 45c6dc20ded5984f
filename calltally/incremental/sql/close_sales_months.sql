WITH deliveries AS (
    SELECT sale_id, received_at, country,
           date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS received_month,
           date_trunc('month', make_timestamp(epoch_us(sold_at)))::DATE AS sale_month,
           coalesce(TRY_CAST(regexp_extract(quantity, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT), 0) AS units
    FROM call_sales
), closes AS (
    SELECT received_month AS closed_month, lead(received_month) OVER (ORDER BY received_month) AS next_close
    FROM deliveries
    GROUP BY received_month
), standing AS (
    SELECT *
    FROM closes JOIN deliveries ON received_month <= closed_month
    QUALIFY row_number() OVER (PARTITION BY closed_month, sale_id ORDER BY received_at DESC) = 1
), differences AS (
    SELECT closed_month, sale_month, country, 1 AS sales, units FROM standing
    UNION ALL
    SELECT next_close, sale_month, country, -1, -units FROM standing WHERE next_close IS NOT NULL
)
SELECT closed_month, sale_month, country, sum(sales)::BIGINT AS sales_change, sum(units)::BIGINT AS quantity_change
FROM differences
GROUP BY ALL
HAVING sales_change <> 0 OR quantity_change <> 0
