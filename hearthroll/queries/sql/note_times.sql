-- Every case note text of the current and the archived exports, read as a time.
WITH notes AS (
    SELECT last_note, trim(last_note, $SPACE) AS note
    FROM (SELECT last_note FROM enrollments UNION SELECT last_note FROM enrollment_archive)
)
SELECT last_note,
    CASE
        WHEN regexp_matches(note, '^0000|/0000') THEN NULL
        WHEN regexp_full_match(note, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?')
            THEN try_cast(note AS TIMESTAMP)
        WHEN regexp_full_match(note, '\d\d?/\d\d?/\d{4}( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
            THEN try_strptime(note, ['%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S'])
        WHEN regexp_full_match(note, '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]\d(:[0-5]\d)? [AP]M')
            THEN try_strptime(note, ['%m/%d/%Y %I:%M %p', '%m/%d/%Y %I:%M:%S %p'])
    END AS note_at
FROM notes
