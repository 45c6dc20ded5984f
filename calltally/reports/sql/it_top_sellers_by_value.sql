WITH pairs AS (
    SELECT id, area,
           TRY_CAST(regexp_extract(calls_made, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS calls_made,
           TRY_CAST(regexp_extract(calls_successful, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS calls_successful,
           name, address,
           TRY_CAST(regexp_extract(sales_amount, '^ *[+-]?[0-9]{1,9}([.][0-9]{1,2})? *$') AS DECIMAL(18, 2)) AS sales_amount
    FROM employee_calls JOIN employee_sales USING (id)
    WHERE area = 'IT'
)
SELECT *, row_number() OVER (ORDER BY sales_amount DESC, id, calls_made, calls_successful, name, address) AS rank
FROM pairs
QUALIFY rank <= 100
