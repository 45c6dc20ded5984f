WITH spellings (column_name, spelling, row_count) AS (
    SELECT 'area', area, count(*) FROM employee_calls GROUP BY area
    UNION ALL SELECT 'country', country, count(*) FROM call_sales GROUP BY country
    UNION ALL SELECT 'product_sold', product_sold, count(*) FROM call_sales GROUP BY product_sold
)
SELECT column_name, spelling,
       first(spelling) OVER (PARTITION BY column_name, lower(trim(spelling, ' ')) ORDER BY row_count DESC, spelling)
           AS usual_spelling,
       row_count
FROM spellings
QUALIFY spelling <> usual_spelling
