SELECT id, area, name, address, regexp_extract(address, '[0-9]{4}[[:space:]]?[A-Z]{2}') AS postcode
FROM employee_calls JOIN employee_sales USING (id)
WHERE area = 'Marketing'
