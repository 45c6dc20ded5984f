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
    SELECT *, (sales_amount * 100)::HUGEINT AS cents,
           greatest((sum(cents) OVER (PARTITION BY area) + 50) // 100, 0) AS pool_cents
    FROM calls JOIN amounts USING (id)
), qualified AS (
    SELECT *, sum(cents) OVER (PARTITION BY area) AS claims, sum(cents) OVER (PARTITION BY area ORDER BY id) AS so_far
    FROM entrants
    WHERE sales_amount > 0 AND made > 0 AND successful <= made AND 100 * successful > 75 * made
)
SELECT area, id, sales_amount, (pool_cents::BIGINT * 0.01)::DECIMAL(18, 2) AS pool,
       ((pool_cents * so_far // claims - pool_cents * (so_far - cents) // claims)::BIGINT * 0.01)::DECIMAL(18, 2) AS bonus
FROM qualified
