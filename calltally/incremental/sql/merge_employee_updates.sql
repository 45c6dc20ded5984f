WITH latest AS (
    SELECT * FROM employee_updates QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT id, area, calls_made, calls_successful, make_timestamp(epoch_us(updated_at)) AS updated_at
FROM latest
WHERE NOT has_left
UNION ALL
SELECT id, area, calls_made, calls_successful, NULL
FROM employee_calls ANTI JOIN latest USING (id)
