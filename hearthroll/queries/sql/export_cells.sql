-- Every value of the export as text, nulls included.
SELECT *
FROM (SELECT src_row, program_name, COLUMNS(* EXCLUDE (src_row, program_name))::TEXT FROM enrollments)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (src_row, program_name))))
