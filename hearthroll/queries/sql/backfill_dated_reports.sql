SELECT export_date, tab_name, count(src_row) AS row_count, count(*) FILTER (days_no_contact > 30) AS overdue_count,
    count(*) FILTER (legal_assistance = 'Received') AS legal_count,
    max(last_recert_date) FILTER (layout != 'reduced') AS latest_recert_date
FROM (SELECT *, unnest((SELECT list(export_date) FROM export_calendar)) AS export_date FROM tab_catalog)
LEFT JOIN archived_lines USING (export_date, tab_name)
LEFT JOIN archived_report_rows USING (export_date, src_row)
GROUP BY ALL
