SELECT *, floor((epoch_us(export_date::TIMESTAMP) - epoch_us(note_at)) / 86400e6)::INT AS gap,
    trim(coalesce(assigned_staff, ''), $SPACE) AS login_name
FROM enrollment_archive JOIN export_calendar USING (export_date, export_no) LEFT JOIN note_times USING (last_note)
QUALIFY row_number() OVER (
    PARTITION BY export_date, client_id, program_name
    ORDER BY if(event_label = 'At Exit', 'ZAT Exit', event_label) NULLS LAST, src_row
) = 1
