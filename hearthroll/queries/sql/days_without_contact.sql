SELECT src_row, note_at,
    floor((epoch_us(TIMESTAMP '2026-06-01') - epoch_us(note_at)) / 86400e6)::INT AS days_no_contact,
    coalesce(days_no_contact > 30, false) AS overdue
FROM enrollments LEFT JOIN note_times USING (last_note)
