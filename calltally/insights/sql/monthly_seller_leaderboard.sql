WITH totals AS (
    SELECT country, date_trunc('month', make_timestamp(epoch_us(sold_at)))::DATE AS sale_month, caller_id,
           sum(coalesce(TRY_CAST(regexp_extract(quantity, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT), 0))::BIGINT AS total_quantity
    FROM call_sales
    WHERE caller_id IS NOT NULL AND sold_at IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY country, sale_month ORDER BY total_quantity DESC, caller_id) AS rank
    FROM totals
)
SELECT r.*, earlier.rank AS previous_rank
FROM ranked r
LEFT JOIN ranked earlier
    ON earlier.country IS NOT DISTINCT FROM r.country AND earlier.caller_id = r.caller_id
   AND earlier.sale_month + INTERVAL 1 MONTH = r.sale_month
WHERE r.rank <= 3
