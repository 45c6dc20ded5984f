WITH sales AS (
    SELECT country, product_sold,
           TRY_CAST(regexp_extract(age, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS years,
           TRY_CAST(regexp_extract(quantity, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS units
    FROM call_sales
), totals AS (
    SELECT country, (CASE WHEN years >= 0 THEN years // 10 * 10 END)::INTEGER AS age_band, product_sold,
           sum(units)::BIGINT AS total_quantity
    FROM sales
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY country, age_band ORDER BY total_quantity DESC, product_sold) AS rank
FROM totals
QUALIFY rank <= 3
