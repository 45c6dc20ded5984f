SELECT id, nullif(name, '') AS name, nullif(address, '') AS address, nullif(sales_amount, '') AS sales_amount
FROM employee_sales
