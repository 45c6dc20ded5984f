WITH pairs AS (
    SELECT area, id,
           TRY_CAST(regexp_extract(sales_amount, '^ *[+-]?[0-9]{1,9}([.][0-9]{1,2})? *$') AS DECIMAL(18, 2)) AS sales_amount
    FROM employee_calls JOIN employee_sales USING (id)
)
SELECT *, row_number() OVER (PARTITION BY area ORDER BY sales_amount DESC, id) AS rank
FROM pairs
