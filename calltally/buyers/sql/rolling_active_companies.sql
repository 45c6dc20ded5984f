WITH purchases AS (
    SELECT country, company, make_timestamp(epoch_us(sold_at))::DATE AS sale_day
    FROM call_sales
    WHERE company IS NOT NULL AND sold_at IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(sold), max(sold), INTERVAL 1 DAY))::DATE AS sale_day
    FROM (SELECT make_timestamp(epoch_us(sold_at))::DATE AS sold FROM call_sales)
), grid AS (
    SELECT * FROM (SELECT DISTINCT country FROM purchases), days
)
SELECT grid.country, grid.sale_day, count(DISTINCT company) FILTER (purchases.sale_day = grid.sale_day) AS companies,
       count(DISTINCT company) AS active_companies
FROM grid
LEFT JOIN purchases
    ON purchases.country IS NOT DISTINCT FROM grid.country
    AND purchases.sale_day BETWEEN grid.sale_day - 29 AND grid.sale_day
GROUP BY ALL
