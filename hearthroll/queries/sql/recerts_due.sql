SELECT client_id, program_name, assigned_staff, last_recert_date, last_recert_date + 90 AS due_date,
    (due_date - DATE '2026-06-01')::INT AS days_left
FROM report_rows
WHERE due_date <= DATE '2026-06-15'
