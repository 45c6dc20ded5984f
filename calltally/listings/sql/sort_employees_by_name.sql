SELECT row_number() OVER (ORDER BY name NULLS FIRST, id, address) AS sort_position, name, id, address
FROM employee_sales
