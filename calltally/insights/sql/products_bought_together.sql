WITH bought AS (
    SELECT DISTINCT company, product_sold FROM call_sales WHERE company IS NOT NULL AND product_sold IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_sold) AS buyers FROM bought
)
SELECT a.product_sold AS product_a, b.product_sold AS product_b, count(*) AS companies_both,
       a.buyers AS companies_a, b.buyers AS companies_b,
       count(*) * (SELECT count(DISTINCT company) FROM bought) / (a.buyers * b.buyers) AS lift
FROM counted a JOIN counted b ON a.company = b.company AND a.product_sold < b.product_sold
GROUP BY a.product_sold, b.product_sold, a.buyers, b.buyers
