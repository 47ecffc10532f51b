WITH waits AS (
    SELECT program_name, coalesce(move_in_date <= DATE '2026-06-01', false) AS is_housed,
        (if(is_housed, move_in_date, DATE '2026-06-01') - begin_date)::INT AS duration
    FROM dedup_enrollments
    WHERE program_name ILIKE '%rrh%' AND begin_date <= DATE '2026-06-01' AND (move_in_date < begin_date) IS NOT TRUE
), steps AS (
    SELECT program_name, wait_days, count(*) AS at_risk, count(*) FILTER (is_housed AND duration = wait_days) AS housed
    FROM (SELECT DISTINCT program_name, duration AS wait_days FROM waits WHERE is_housed)
    JOIN waits USING (program_name)
    WHERE duration >= wait_days
    GROUP BY ALL
)
SELECT *, 1 - product(1 - housed / at_risk) OVER (PARTITION BY program_name ORDER BY wait_days) AS housed_share
FROM steps
