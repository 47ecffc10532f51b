SELECT * EXCLUDE (export_date, export_no, received_at, previous_date, next_date, note_at, gap, login_name),
    min(export_date) OVER enrollment AS first_seen, export_date AS last_seen, count(*) OVER enrollment AS exports_seen,
    next_date IS NULL AS active
FROM archived_survivors
WINDOW enrollment AS (PARTITION BY client_id, program_name)
QUALIFY export_date = max(export_date) OVER enrollment
