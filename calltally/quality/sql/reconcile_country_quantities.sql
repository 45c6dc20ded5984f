WITH sales AS (
    SELECT country, coalesce(TRY_CAST(regexp_extract(quantity, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT), 0) AS units,
           (SELECT count(*) FROM employee_calls WHERE id = caller_id) AS matches
    FROM call_sales
)
SELECT country, count(*) AS sale_rows, sum(units)::BIGINT AS input_quantity,
       sum(if(matches = 0, units, 0))::BIGINT AS lost_quantity,
       sum(if(matches > 1, units * (matches - 1), 0))::BIGINT AS added_quantity,
       sum(units * matches)::BIGINT AS joined_quantity
FROM sales
GROUP BY country
