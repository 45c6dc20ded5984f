WITH purchases AS (
    SELECT company, date_trunc('month', make_timestamp(epoch_us(sold_at)))::DATE AS sale_month,
           min(sale_month) OVER (PARTITION BY company) AS cohort_month
    FROM call_sales
    WHERE company IS NOT NULL AND sold_at IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT company) AS cohort_companies FROM purchases GROUP BY cohort_month
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(sold)), max(sold), INTERVAL 1 MONTH))::DATE AS sale_month
    FROM (SELECT make_timestamp(epoch_us(sold_at)) AS sold FROM call_sales)
), followed AS (
    SELECT * FROM cohorts JOIN months ON sale_month >= cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INTEGER AS months_later,
       count(DISTINCT company) AS companies, cohort_companies, companies / cohort_companies AS retention
FROM followed LEFT JOIN purchases USING (cohort_month, sale_month)
GROUP BY cohort_month, months_later, cohort_companies
