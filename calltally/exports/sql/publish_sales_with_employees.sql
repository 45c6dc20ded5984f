SELECT sale_id, caller_id, area, name, company, nullif(country, '') AS country, product_sold,
       TRY_CAST(regexp_extract(quantity, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS quantity,
       TRY_CAST(regexp_extract(age, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT)::INTEGER AS age
FROM call_sales
JOIN employee_calls ON caller_id = employee_calls.id
JOIN employee_sales ON caller_id = employee_sales.id
