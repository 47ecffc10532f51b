WITH notes AS (
    SELECT src_row, note_at, trim(coalesce(last_note, ''), $SPACE) AS note
    FROM enrollments LEFT JOIN note_times USING (last_note)
)
SELECT
    CASE
        WHEN note = '' THEN 'blank'
        WHEN NOT regexp_matches(note, '\d') THEN 'text'
        ELSE regexp_replace(regexp_replace(note, '\pL+', 'w', 'g'), '\d', '9', 'g')
    END AS shape,
    count(*) AS row_count, count(note_at) AS readable, min(src_row) AS first_row
FROM notes
GROUP BY shape
