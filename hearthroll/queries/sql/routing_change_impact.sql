SELECT tab_name, src_row, client_id, program_name, if(bool_or(supplied), 'gained', 'lost') AS movement
FROM tab_members JOIN dedup_enrollments USING (src_row)
GROUP BY tab_name, src_row, client_id, program_name
HAVING count(*) = 1
