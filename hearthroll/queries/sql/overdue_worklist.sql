SELECT login_name, (row_number() OVER (PARTITION BY login_name ORDER BY days_no_contact DESC, src_row))::INT AS place,
    src_row, client_id, program_name, days_no_contact
FROM report_rows
WHERE overdue
QUALIFY place <= 10
