WITH totals AS (
    SELECT area,
           sum(TRY_CAST(regexp_extract(sales_amount, '^ *[+-]?[0-9]{1,9}([.][0-9]{1,2})? *$') AS DECIMAL(18, 2))) AS amount,
           sum(TRY_CAST(regexp_extract(calls_made, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT))::BIGINT AS made,
           sum(TRY_CAST(regexp_extract(calls_successful, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT))::BIGINT AS successful
    FROM employee_calls JOIN employee_sales USING (id)
    GROUP BY area
)
SELECT area, format('{:,}', CAST(round_even(amount, 0) AS BIGINT)) AS total_sales_amount,
       made AS total_calls_made, successful AS total_calls_successful,
       TRY_CAST(trunc(successful / nullif(made, 0) * 100) AS INTEGER) AS success_calls_perc
FROM totals
