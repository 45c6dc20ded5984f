WITH cells (column_name, stored, pattern) AS (
    SELECT 'calls_made', calls_made, '' FROM employee_calls
    UNION ALL SELECT 'calls_successful', calls_successful, '' FROM employee_calls
    UNION ALL SELECT 'sales_amount', sales_amount, '([.][0-9]{1,2})?' FROM employee_sales
    UNION ALL SELECT 'quantity', quantity, '' FROM call_sales
    UNION ALL SELECT 'age', age, '' FROM call_sales
), numbers AS (
    SELECT *, TRY_CAST(regexp_extract(stored, '^ *[+-]?[0-9]{1,9}' || pattern || ' *$') AS DECIMAL(18, 2)) AS number
    FROM cells
)
SELECT column_name, count(pattern) - count(stored) AS null_rows, count(number) AS readable_rows,
       count(stored) - count(number) AS unreadable_rows, count(*) FILTER (number < 0) AS negative_rows,
       min(number) AS smallest, max(number) AS largest, sum(number)::DECIMAL(28, 2) AS total
FROM unnest(['calls_made', 'calls_successful', 'sales_amount', 'quantity', 'age']) AS profiled (column_name)
LEFT JOIN numbers USING (column_name)
GROUP BY column_name
