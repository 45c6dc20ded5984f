SELECT company, count(*) AS sale_rows, (sum(count(*)) OVER ())::BIGINT AS all_rows
FROM call_sales
WHERE company IS NOT NULL
GROUP BY company
QUALIFY sale_rows * 1000 >= all_rows
