WITH totals AS (
    SELECT country, caller_id, count(*) AS sale_rows,
           sum(TRY_CAST(regexp_extract(quantity, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT))::BIGINT AS total_quantity
    FROM call_sales
    WHERE caller_id IN (SELECT id FROM employee_sales)
    GROUP BY country, caller_id
)
SELECT country, caller_id, (SELECT min(name) FROM employee_sales WHERE id = caller_id) AS name,
       sale_rows, total_quantity
FROM totals
QUALIFY row_number() OVER (PARTITION BY country ORDER BY total_quantity DESC, caller_id) = 1
