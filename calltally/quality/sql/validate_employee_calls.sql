WITH records AS (
    SELECT *, count(id) OVER (PARTITION BY id) AS id_rows,
           TRY_CAST(regexp_extract(calls_made, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS made,
           TRY_CAST(regexp_extract(calls_successful, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS successful
    FROM employee_calls
), broken AS (
    SELECT *, 'missing_id' AS broken_rule FROM records WHERE id IS NULL
    UNION ALL SELECT *, 'repeated_id' FROM records WHERE id_rows > 1
    UNION ALL SELECT *, 'missing_area' FROM records WHERE area IS NULL OR trim(area, ' ') = ''
    UNION ALL SELECT *, 'bad_count' FROM records WHERE made IS NULL OR successful IS NULL OR made < 0 OR successful < 0
    UNION ALL SELECT *, 'no_calls' FROM records WHERE made = 0
    UNION ALL SELECT *, 'too_many_successes' FROM records WHERE successful > made
)
SELECT id, area, calls_made, calls_successful, broken_rule FROM broken
