SELECT src_row, client_id, program_name,
    list_filter([
        if(client_id IS NULL, 'no_client', NULL),
        if(trim(coalesce(program_name, ''), $SPACE) = '', 'no_program', NULL),
        if(trim(last_note, $SPACE) != '' AND note_at IS NULL, 'bad_note', NULL),
        if(note_at >= TIMESTAMP '2026-06-02', 'future_note', NULL),
        if(begin_date > DATE '2026-06-01', 'future_begin', NULL),
        if(move_in_date < begin_date, 'move_in_before_begin', NULL)
    ], lambda reason: reason IS NOT NULL) AS reasons
FROM enrollments JOIN days_without_contact USING (src_row)
WHERE len(reasons) > 0
