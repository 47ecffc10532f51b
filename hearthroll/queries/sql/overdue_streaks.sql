WITH marked AS (
    SELECT *, (lag(export_date) OVER (PARTITION BY client_id, program_name ORDER BY export_date) = previous_date)
        IS NOT TRUE AS opens
    FROM archived_survivors
    WHERE gap > 30
), runs AS (
    SELECT *,
        max(export_date) FILTER (opens) OVER (PARTITION BY client_id, program_name ORDER BY export_date) AS first_date
    FROM marked
)
SELECT client_id, program_name, first_date, max(export_date) AS last_date, count(*) AS exports, max(gap) AS longest_gap,
    bool_or(next_date IS NULL) AS ongoing
FROM runs
GROUP BY ALL
HAVING exports >= 3
