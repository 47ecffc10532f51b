WITH totals AS (
    SELECT export_date, tab_name, count(src_row) AS survivors
    FROM (
        SELECT export_date, unnest((SELECT list(DISTINCT tab_name) FROM archived_lines)) AS tab_name
        FROM export_calendar
    )
    LEFT JOIN archived_lines USING (export_date, tab_name)
    GROUP BY ALL
)
SELECT *,
    median(survivors) OVER (PARTITION BY tab_name ORDER BY export_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
        AS usual,
    (usual >= 10 AND survivors < usual / 2) IS TRUE AS alert
FROM totals
