SELECT * FROM enrollment_report
