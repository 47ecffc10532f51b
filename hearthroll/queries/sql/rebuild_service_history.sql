WITH shown AS (
    SELECT client_id, program_name, 'contact' AS kind, note_at::DATE AS event_date, export_date, begin_date, login_name
    FROM archived_survivors
    UNION ALL
    SELECT a.client_id, a.program_name, 'recert', last_recert_date, a.export_date, a.begin_date, login_name
    FROM archived_survivors a JOIN archived_report_rows USING (src_row)
),
events AS (
    SELECT client_id, program_name, kind, event_date, min(export_date) AS first_seen,
        arg_min(login_name, export_date) AS login_name
    FROM shown
    WHERE client_id IS NOT NULL AND event_date <= export_date AND (begin_date IS NULL OR event_date >= begin_date)
    GROUP BY ALL
)
SELECT *,
    (event_date - lag(event_date) OVER (PARTITION BY client_id, program_name, kind ORDER BY event_date))::INT AS gap_days,
    coalesce(gap_days > if(kind = 'contact', 30, 90), false) AS late
FROM events
