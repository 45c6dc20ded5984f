WITH pairs AS (
    SELECT id, area, nullif(left(regexp_extract(address, '[0-9]{4}[[:space:]]?[A-Z]{2}'), 2), '') AS district,
           TRY_CAST(regexp_extract(sales_amount, '^ *[+-]?[0-9]{1,9}([.][0-9]{1,2})? *$') AS DECIMAL(18, 2)) AS amount,
           TRY_CAST(regexp_extract(calls_made, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS made,
           TRY_CAST(regexp_extract(calls_successful, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS successful
    FROM employee_calls JOIN employee_sales USING (id)
)
SELECT area, district, count(DISTINCT id) AS employees, sum(amount)::DECIMAL(28, 2) AS total_sales_amount,
       sum(successful) / nullif(sum(made), 0) AS success_rate
FROM pairs
GROUP BY area, district
