WITH records AS (
    SELECT *, count(id) OVER (PARTITION BY id) AS id_rows,
           TRY_CAST(regexp_extract(sales_amount, '^ *[+-]?[0-9]{1,9}([.][0-9]{1,2})? *$') AS DECIMAL(18, 2)) AS amount
    FROM employee_sales
), broken AS (
    SELECT *, 'missing_id' AS broken_rule FROM records WHERE id IS NULL
    UNION ALL SELECT *, 'repeated_id' FROM records WHERE id_rows > 1
    UNION ALL SELECT *, 'missing_name' FROM records WHERE name IS NULL OR trim(name, ' ') = ''
    UNION ALL SELECT *, 'no_postcode' FROM records
              WHERE address IS NULL OR NOT regexp_matches(address, '(^|,) *[0-9]{4} *[A-Za-z]{2} *(,|$)')
    UNION ALL SELECT *, 'bad_amount' FROM records WHERE amount IS NULL OR amount < 0
)
SELECT id, name, address, sales_amount, broken_rule FROM broken
