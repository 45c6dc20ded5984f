WITH states AS (
    SELECT * FROM employee_updates QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY update_id DESC) = 1
), listed AS (
    SELECT id, min(area) AS area FROM employee_calls GROUP BY id
), credited AS (
    SELECT CASE WHEN sold_at IS NULL THEN 'unknown' WHEN has_left THEN 'left' WHEN NOT has_left THEN 'update'
                WHEN listed.id IS NOT NULL THEN 'initial' ELSE 'unknown' END AS basis,
           CASE basis WHEN 'update' THEN states.area WHEN 'initial' THEN listed.area END AS area,
           TRY_CAST(regexp_extract(quantity, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS units
    FROM call_sales
    ASOF LEFT JOIN states ON states.id = caller_id AND sold_at >= updated_at
    LEFT JOIN listed ON listed.id = caller_id
)
SELECT basis, area, count(*) AS sale_rows, sum(units)::BIGINT AS total_quantity
FROM credited
GROUP BY basis, area
