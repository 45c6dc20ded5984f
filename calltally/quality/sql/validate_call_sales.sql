WITH records AS (
    SELECT *, TRY_CAST(regexp_extract(quantity, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS units,
           TRY_CAST(regexp_extract(age, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS years
    FROM call_sales
), broken AS (
    SELECT *, 'unknown_caller' AS broken_rule FROM records WHERE NOT EXISTS (FROM employee_calls WHERE id = caller_id)
    UNION ALL SELECT *, 'missing_country' FROM records WHERE country IS NULL OR trim(country, ' ') = ''
    UNION ALL SELECT *, 'missing_product' FROM records WHERE product_sold IS NULL OR trim(product_sold, ' ') = ''
    UNION ALL SELECT *, 'bad_quantity' FROM records WHERE units IS NULL OR units <= 0
    UNION ALL SELECT *, 'implausible_age' FROM records WHERE age IS NOT NULL AND coalesce(years, 0) NOT BETWEEN 15 AND 110
    UNION ALL SELECT *, 'received_before_sold' FROM records WHERE received_at < sold_at
)
SELECT sale_id, caller_id, company, country, product_sold, quantity, age,
       make_timestamp(epoch_us(sold_at)) AS sold_at, make_timestamp(epoch_us(received_at)) AS received_at, broken_rule
FROM broken
