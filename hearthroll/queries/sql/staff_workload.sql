WITH loads AS (
    SELECT login_name, coalesce(full_name, login_name) AS staff_name, staff_job_type AS job_type,
        count(*) AS survivors, count(DISTINCT client_id) AS distinct_clients, count(DISTINCT program_name) AS programs,
        count(*) FILTER (overdue) AS overdue
    FROM report_rows LEFT JOIN roster_last_wins USING (login_name)
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY job_type ORDER BY survivors DESC) AS load_rank FROM loads
