SELECT * EXCLUDE src_row FROM archived_report_rows
