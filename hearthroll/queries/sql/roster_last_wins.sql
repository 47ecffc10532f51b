WITH entries AS (
    SELECT src_row, trim(coalesce(COLUMNS('_name|job_type'), ''), $SPACE) FROM staff_roster
)
SELECT login_name, if(last_name != '' AND first_name != '', last_name || ', ' || first_name, login_name) AS full_name,
    job_type
FROM entries
WHERE login_name != ''
QUALIFY src_row = max(src_row) OVER (PARTITION BY login_name)
