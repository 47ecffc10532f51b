SELECT export_date, max(export_no) AS export_no, lag(export_date) OVER (ORDER BY export_date) AS previous_date,
    lead(export_date) OVER (ORDER BY export_date) AS next_date
FROM enrollment_archive
GROUP BY export_date
