SELECT tab_name, src_row, client_id, program_name, office_location
FROM tab_members JOIN dedup_enrollments USING (src_row)
WHERE NOT supplied
