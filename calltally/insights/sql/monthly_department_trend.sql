WITH months AS (
    SELECT area, date_trunc('month', make_timestamp(epoch_us(sold_at)))::DATE AS sale_month,
           count(DISTINCT caller_id) AS callers,
           sum(coalesce(TRY_CAST(regexp_extract(quantity, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT), 0))::BIGINT AS total_quantity
    FROM call_sales JOIN employee_calls ON caller_id = id
    WHERE sold_at IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, m.total_quantity - earlier.total_quantity AS quantity_change,
       (sum(m.total_quantity) OVER (PARTITION BY m.area ORDER BY m.sale_month))::BIGINT AS running_quantity
FROM months m
LEFT JOIN months earlier
    ON earlier.area IS NOT DISTINCT FROM m.area AND earlier.sale_month + INTERVAL 1 MONTH = m.sale_month
