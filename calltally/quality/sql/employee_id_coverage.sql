WITH ids AS (
    SELECT id FROM employee_calls UNION SELECT id FROM employee_sales UNION SELECT caller_id FROM call_sales
), counted AS (
    SELECT id,
           (SELECT count(*) FROM employee_calls c WHERE c.id = ids.id) AS calls_rows,
           (SELECT count(*) FROM employee_sales p WHERE p.id = ids.id) AS people_rows,
           (SELECT count(*) FROM call_sales WHERE caller_id = ids.id) AS sale_rows
    FROM ids
    WHERE id IS NOT NULL
)
SELECT *, CASE WHEN calls_rows = 0 OR people_rows = 0 THEN 'missing' ELSE 'repeated' END AS problem
FROM counted
WHERE NOT (calls_rows = 1 AND people_rows = 1)
