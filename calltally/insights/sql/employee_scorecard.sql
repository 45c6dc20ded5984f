WITH employees AS (
    SELECT id, area,
           sum(TRY_CAST(regexp_extract(calls_successful, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT))
               / nullif(sum(TRY_CAST(regexp_extract(calls_made, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT)), 0) AS success_rate
    FROM employee_calls
    WHERE id IS NOT NULL
    GROUP BY id, area
), amounts AS (
    SELECT id, max(TRY_CAST(regexp_extract(sales_amount, '^ *[+-]?[0-9]{1,9}([.][0-9]{1,2})? *$') AS DECIMAL(18, 2)))
               AS sales_amount
    FROM employee_sales
    GROUP BY id
), sales AS (
    SELECT caller_id AS id, count(*) AS sale_rows, count(DISTINCT company) AS companies,
           sum(TRY_CAST(regexp_extract(quantity, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT))::BIGINT AS total_quantity
    FROM call_sales
    GROUP BY caller_id
), products AS (
    SELECT caller_id AS id, product_sold AS main_product
    FROM call_sales
    WHERE product_sold IS NOT NULL
    GROUP BY caller_id, product_sold
    QUALIFY row_number() OVER (PARTITION BY caller_id ORDER BY count(*) DESC, product_sold) = 1
)
SELECT id, area, success_rate, sales_amount, coalesce(sale_rows, 0) AS sale_rows, coalesce(companies, 0) AS companies,
       total_quantity, main_product
FROM employees LEFT JOIN amounts USING (id) LEFT JOIN sales USING (id) LEFT JOIN products USING (id)
