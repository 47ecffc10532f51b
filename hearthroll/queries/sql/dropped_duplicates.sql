WITH contents AS (
    SELECT src_row, row(*COLUMNS(* EXCLUDE src_row)) AS content,
        if(event_label = 'At Exit', 'ZAT Exit', event_label) AS event_key
    FROM enrollments
)
SELECT own.src_row, kept_row,
    CASE
        WHEN own.content IS NOT DISTINCT FROM kept.content THEN 'identical'
        WHEN own.event_key IS NOT DISTINCT FROM kept.event_key THEN 'later_row'
        ELSE 'event_order'
    END AS reason
FROM kept_rows JOIN contents own USING (src_row) JOIN contents kept ON kept.src_row = kept_row
WHERE own.src_row != kept_row
