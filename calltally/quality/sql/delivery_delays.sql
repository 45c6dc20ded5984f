WITH first_deliveries AS (
    SELECT country,
           greatest(make_timestamp(epoch_us(received_at))::DATE - make_timestamp(epoch_us(sold_at))::DATE, 0) AS late
    FROM call_sales
    WHERE sold_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at) = 1
)
SELECT country, late::INTEGER AS days_late, count(*) AS sales,
       sum(sales) OVER (PARTITION BY country ORDER BY late) / sum(sales) OVER (PARTITION BY country) AS share_known
FROM first_deliveries
GROUP BY country, late
