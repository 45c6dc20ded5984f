WITH pairs AS (
    SELECT id, area, name,
           TRY_CAST(regexp_extract(calls_made, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS made,
           TRY_CAST(regexp_extract(calls_successful, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS successful,
           TRY_CAST(regexp_extract(sales_amount, '^ *[+-]?[0-9]{1,9}([.][0-9]{1,2})? *$') AS DECIMAL(18, 2)) AS amount
    FROM employee_calls JOIN employee_sales USING (id)
)
SELECT id, area, name, made AS calls_made, successful AS calls_successful,
       format('{:,}', CAST(round_even(amount, 0) AS BIGINT)) AS sales_amount,
       TRY_CAST(trunc(successful / nullif(made, 0) * 100) AS INTEGER) AS success_calls_perc
FROM pairs
