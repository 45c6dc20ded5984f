WITH pairs AS (
    SELECT caller_id, name, country,
           TRY_CAST(regexp_extract(sales_amount, '^ *[+-]?[0-9]{1,9}([.][0-9]{1,2})? *$') AS DECIMAL(18, 2)) AS amount
    FROM call_sales JOIN employee_sales ON caller_id = id
), totals AS (
    SELECT caller_id, name, country, trunc(sum(amount))::BIGINT AS total_sales_amount
    FROM pairs
    GROUP BY caller_id, name, country
)
SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_sales_amount DESC, caller_id, name) AS rank
FROM totals
QUALIFY rank = 1
