SELECT area, name, count(DISTINCT id) AS employees, min(id) AS smallest_id, max(id) AS largest_id,
       count(DISTINCT address) AS addresses
FROM employee_calls JOIN employee_sales USING (id)
GROUP BY area, name
HAVING count(DISTINCT id) > 1
