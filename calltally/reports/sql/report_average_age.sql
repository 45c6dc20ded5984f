SELECT area, trunc(avg(TRY_CAST(regexp_extract(age, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT)))::INTEGER AS avg_age
FROM call_sales JOIN employee_calls ON caller_id = id
GROUP BY area
