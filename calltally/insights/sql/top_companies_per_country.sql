WITH companies AS (
    SELECT country, company,
           sum(coalesce(TRY_CAST(regexp_extract(quantity, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT), 0))::BIGINT AS total_quantity,
           count(DISTINCT caller_id) AS callers
    FROM call_sales
    WHERE company IS NOT NULL
    GROUP BY country, company
)
SELECT *, total_quantity / nullif(sum(total_quantity) OVER (PARTITION BY country), 0) AS country_share,
       row_number() OVER (PARTITION BY country ORDER BY total_quantity DESC, company) AS rank
FROM companies
QUALIFY rank <= 10
