WITH pairs AS (
    SELECT area, caller_id, TRY_CAST(regexp_extract(age, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS years
    FROM call_sales JOIN (SELECT DISTINCT id, area FROM employee_calls) ON caller_id = id
), callers AS (
    SELECT area, caller_id, sum(years) AS years, count(*) AS sales, avg(years) AS own_mean
    FROM pairs
    WHERE years IS NOT NULL
    GROUP BY area, caller_id
)
SELECT area, count(*) AS callers, sum(years) / sum(sales) AS mean_of_sales, avg(own_mean) AS mean_of_callers
FROM callers
GROUP BY area
