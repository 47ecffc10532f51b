SELECT * EXCLUDE (office_location, src_row, event_key, overdue, login_name) FROM report_rows
