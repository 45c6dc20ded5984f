WITH pairs AS (
    SELECT area, id, name,
           TRY_CAST(regexp_extract(sales_amount, '^ *[+-]?[0-9]{1,9}([.][0-9]{1,2})? *$') AS DECIMAL(18, 2)) AS amount,
           TRY_CAST(regexp_extract(calls_made, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS made,
           TRY_CAST(regexp_extract(calls_successful, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS successful
    FROM employee_calls JOIN employee_sales USING (id)
), entrants AS (
    SELECT *
    FROM pairs
    WHERE made > 0 AND 100 * successful > 75 * made
    QUALIFY row_number() OVER (PARTITION BY area, id ORDER BY amount DESC, name, made, successful) = 1
)
SELECT area, id, name, format('{:,}', CAST(round_even(amount, 0) AS BIGINT)) AS total_sales_amount,
       made AS total_calls_made, successful AS total_calls_successful,
       TRY_CAST(trunc(successful / nullif(made, 0) * 100) AS INTEGER) AS success_calls_perc,
       row_number() OVER (PARTITION BY area ORDER BY amount DESC, id) AS rank
FROM entrants
QUALIFY rank <= 3
