WITH leavers AS (
    SELECT id
    FROM employee_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, update_id DESC) = 1 AND has_left
), served AS (
    SELECT company, caller_id, count(*) AS sales, caller_id IN (FROM leavers) AS has_left
    FROM call_sales
    WHERE company IS NOT NULL AND caller_id IN (SELECT id FROM employee_calls UNION SELECT id FROM employee_updates)
    GROUP BY company, caller_id
)
SELECT company, sum(sales)::BIGINT AS sale_rows, first(caller_id ORDER BY sales DESC, caller_id) AS former_caller_id,
       first(caller_id ORDER BY sales DESC, caller_id) FILTER (NOT has_left) AS new_caller_id
FROM served
GROUP BY company
HAVING first(has_left ORDER BY sales DESC, caller_id)
