SELECT id, area, calls_made, calls_successful, name, address, sales_amount
FROM employee_calls JOIN employee_sales USING (id)
WHERE area = 'IT'
ORDER BY sales_amount DESC, id, calls_made, calls_successful, name, address
LIMIT 100
