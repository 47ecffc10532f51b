WITH marked AS (
    SELECT *,
        (lag(export_date) OVER path = previous_date AND lag(login_name) OVER path = login_name) IS NOT TRUE AS opens,
        (lead(export_date) OVER path = next_date) IS TRUE AS stays
    FROM archived_survivors
    WINDOW path AS (PARTITION BY client_id, program_name ORDER BY export_date)
), runs AS (
    SELECT *,
        max(export_date) FILTER (opens) OVER (PARTITION BY client_id, program_name ORDER BY export_date) AS valid_from
    FROM marked
)
SELECT client_id, program_name, valid_from, next_date AS valid_to, login_name,
    CASE WHEN stays THEN 'reassigned' WHEN next_date IS NOT NULL THEN 'absent' END AS ended_by
FROM runs
QUALIFY export_date = max(export_date) OVER (PARTITION BY client_id, program_name, valid_from)
