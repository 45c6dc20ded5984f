WITH calls AS (
    SELECT id, area,
           sum(TRY_CAST(regexp_extract(calls_made, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT)) AS made,
           sum(TRY_CAST(regexp_extract(calls_successful, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT)) AS successful
    FROM employee_calls
    GROUP BY id, area
), amounts AS (
    SELECT id, max(TRY_CAST(regexp_extract(sales_amount, '^ *[+-]?[0-9]{1,9}([.][0-9]{1,2})? *$') AS DECIMAL(18, 2)))
               AS sales_amount
    FROM employee_sales
    GROUP BY id
), entrants AS (
    SELECT area, id, successful / made AS success_rate, sales_amount
    FROM calls JOIN amounts USING (id)
    WHERE made > 0 AND successful BETWEEN 0 AND made AND sales_amount IS NOT NULL
)
SELECT *
FROM entrants own
WHERE NOT EXISTS (
    FROM entrants other
    WHERE other.area IS NOT DISTINCT FROM own.area
      AND other.success_rate >= own.success_rate AND other.sales_amount >= own.sales_amount
      AND (other.success_rate > own.success_rate OR other.sales_amount > own.sales_amount)
)
