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
)
SELECT id, area, since AS valid_from, lead(since) OVER (PARTITION BY id ORDER BY since NULLS FIRST) AS valid_to
FROM moves
QUALIFY employed
