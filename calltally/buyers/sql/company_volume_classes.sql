WITH buyers AS (
    SELECT country, company,
           sum(TRY_CAST(regexp_extract(quantity, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT))::BIGINT AS total_quantity
    FROM call_sales
    WHERE company IS NOT NULL
    GROUP BY country, company
    HAVING total_quantity > 0
), in_line AS (
    SELECT *, sum(total_quantity) OVER (PARTITION BY country) AS whole,
           sum(total_quantity) OVER (PARTITION BY country ORDER BY total_quantity DESC, company) AS so_far
    FROM buyers
)
SELECT country, company, total_quantity, so_far / whole AS running_share,
       CASE WHEN 100 * (so_far - total_quantity) < 80 * whole THEN 'A'
            WHEN 100 * (so_far - total_quantity) < 95 * whole THEN 'B' ELSE 'C' END AS volume_class
FROM in_line
