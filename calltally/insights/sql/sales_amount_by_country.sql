WITH amounts AS (
    SELECT id, TRY_CAST(regexp_extract(sales_amount, '^ *[+-]?[0-9]{1,9}([.][0-9]{1,2})? *$') AS DECIMAL(18, 2)) AS amount
    FROM employee_sales
), shares AS (
    SELECT caller_id AS id, country, count(*) / sum(count(*)) OVER (PARTITION BY caller_id) AS share
    FROM call_sales
    GROUP BY caller_id, country
)
SELECT share IS NOT NULL AS has_sales, country, count(*) AS employee_rows,
       sum(amount::DOUBLE * coalesce(share, 1)) AS total_sales_amount
FROM amounts LEFT JOIN shares USING (id)
WHERE amount IS NOT NULL
GROUP BY has_sales, country
