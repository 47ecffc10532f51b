WITH compared AS (
    SELECT coalesce(new.export_date, old.next_date) AS export_date, coalesce(new.client_id, old.client_id) AS client_id,
        coalesce(new.program_name, old.program_name) AS program_name,
        CASE WHEN old.src_row IS NULL THEN 'added' WHEN new.src_row IS NULL THEN 'removed' ELSE 'changed' END
            AS movement,
        [
            if(old.assigned_staff IS DISTINCT FROM new.assigned_staff, 'assigned_staff', NULL),
            if(old.office_location IS DISTINCT FROM new.office_location, 'office_location', NULL),
            if(old.move_in_date IS DISTINCT FROM new.move_in_date, 'move_in_date', NULL),
            if(old.pqi_review IS DISTINCT FROM new.pqi_review, 'pqi_review', NULL),
            if(old.peer_review IS DISTINCT FROM new.peer_review, 'peer_review', NULL)
        ] AS differences
    FROM (SELECT * FROM archived_survivors WHERE next_date IS NOT NULL) old
    FULL JOIN (SELECT * FROM archived_survivors WHERE previous_date IS NOT NULL) new
        ON old.next_date = new.export_date AND old.client_id IS NOT DISTINCT FROM new.client_id
        AND old.program_name IS NOT DISTINCT FROM new.program_name
)
SELECT * EXCLUDE differences,
    list_filter(differences, lambda name: name IS NOT NULL AND movement = 'changed') AS changed_columns
FROM compared
WHERE movement != 'changed' OR len(changed_columns) > 0
