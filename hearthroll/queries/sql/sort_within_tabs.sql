SELECT tab_name,
    row_number() OVER (
        PARTITION BY tab_name ORDER BY program_name NULLS LAST, event_key NULLS LAST, client_id NULLS LAST
    ) AS row_no,
    src_row, program_name, event_key, client_id
FROM tab_members JOIN dedup_enrollments USING (src_row)
WHERE supplied
