WITH facts AS (SELECT * FROM enrollments JOIN days_without_contact USING (src_row) JOIN kept_rows USING (src_row))
SELECT own.src_row, own.client_id, own.program_name,
    bool_or((own.event_label IS DISTINCT FROM 'At Exit' AND other.event_label = 'At Exit') IS TRUE) AS hides_exit,
    bool_or((own.program_name ILIKE '%rrh%' AND own.move_in_date IS NULL AND other.move_in_date IS NOT NULL) IS TRUE)
        AS hides_move_in,
    bool_or((own.overdue AND other.days_no_contact <= 30) IS TRUE) AS hides_contact
FROM facts own JOIN facts other ON other.kept_row = own.src_row AND other.src_row != own.src_row
GROUP BY ALL
HAVING hides_exit OR hides_move_in OR hides_contact
