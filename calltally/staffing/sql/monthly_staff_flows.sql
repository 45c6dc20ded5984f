WITH states AS (
    SELECT id, make_timestamp(epoch_us(updated_at)) AS since, NOT has_left AS employed, if(has_left, NULL, area) AS area
    FROM employee_updates
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY update_id DESC) = 1
    UNION ALL
    SELECT id, NULL, true, min(area) FROM employee_calls WHERE id IS NOT NULL GROUP BY id
), moves AS (
    SELECT *, lag(employed, 1, false) OVER in_time AS was_employed, lag(area) OVER in_time AS old_area
    FROM states
    WINDOW in_time AS (PARTITION BY id ORDER BY since NULLS FIRST)
    QUALIFY employed <> was_employed OR area IS DISTINCT FROM old_area
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(since)), max(since), INTERVAL 1 MONTH)) AS since FROM states
), flows AS (
    SELECT area, since, 1 AS step, was_employed AS is_move FROM moves WHERE employed
    UNION ALL
    SELECT old_area, since, -1, employed FROM moves WHERE was_employed
    UNION ALL
    SELECT area, since, 0, false FROM (SELECT DISTINCT area FROM moves WHERE employed), months
)
SELECT area, date_trunc('month', since)::DATE AS month,
       count(*) FILTER (step = 1 AND NOT is_move) AS joiners, count(*) FILTER (step = 1 AND is_move) AS moved_in,
       count(*) FILTER (step = -1 AND is_move) AS moved_out, count(*) FILTER (step = -1 AND NOT is_move) AS leavers,
       (sum(sum(step)) OVER (PARTITION BY area ORDER BY month NULLS FIRST))::BIGINT AS headcount
FROM flows
GROUP BY area, month
QUALIFY month IS NOT NULL
