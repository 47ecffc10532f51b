WITH current_takes AS (
    SELECT * FROM enrollment_archive QUALIFY export_no = max(export_no) OVER (PARTITION BY export_date)
), first_exits AS (
    SELECT * FROM current_takes
    WHERE event_label = 'At Exit' AND client_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id, program_name ORDER BY export_date, src_row) = 1
), followed AS (
    SELECT *, EXISTS (
        SELECT 1 FROM enrollments later
        WHERE later.client_id = gone.client_id AND later.begin_date > gone.export_date
            AND later.begin_date <= DATE '2026-06-01'
    ) AS came_back
    FROM first_exits gone
    WHERE export_date > (SELECT min(export_date) FROM enrollment_archive)
)
SELECT program_name, date_trunc('month', export_date)::DATE AS exit_month, count(*) AS exits,
    count(move_in_date) AS moved_in,
    median(days_enrolled::DOUBLE) FILTER (days_enrolled >= 0) AS median_days_enrolled,
    count(*) FILTER (came_back) AS returned
FROM followed
GROUP BY ALL
