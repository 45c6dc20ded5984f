WITH employees AS (
    SELECT area, id,
           sum(TRY_CAST(regexp_extract(calls_made, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT)) AS made,
           sum(TRY_CAST(regexp_extract(calls_successful, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT)) AS successful
    FROM employee_calls
    WHERE id IS NOT NULL
    GROUP BY area, id
), tried AS (
    SELECT *, unnest(range(50, 100, 5))::INTEGER AS threshold FROM employees
)
SELECT area, threshold, count(*) AS employees,
       count(*) FILTER (successful > threshold) AS pass_by_count,
       count(*) FILTER (made > 0 AND 100 * successful > threshold * made) AS pass_by_rate,
       count(*) FILTER (successful > threshold AND made > 0 AND 100 * successful > threshold * made) AS pass_both
FROM tried
GROUP BY area, threshold
