SELECT DISTINCT client_id, program_name, note_at,
    note_at::DATE + if(note_at > date_trunc('day', note_at), 32, 31) AS overdue_from
FROM enrollment_archive JOIN note_times USING (last_note)
WHERE note_at + INTERVAL 31 DAY <= export_date
