WITH totals AS (
    SELECT tab_name, export_date, count(*) AS survivors, count(*) FILTER (gap > 30) AS overdue
    FROM archived_lines
    GROUP BY ALL
)
SELECT *, overdue / survivors AS overdue_share, overdue - lag(overdue) OVER recent AS overdue_change,
    sum(overdue) OVER recent / sum(survivors) OVER recent AS rolling_share
FROM totals
WINDOW recent AS (PARTITION BY tab_name ORDER BY export_date ROWS 3 PRECEDING)
