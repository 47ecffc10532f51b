SELECT src_row,
    CASE WHEN program_name ILIKE '%rrh%' THEN if(move_in_date IS NULL, 'Not Housed', 'Housed') ELSE '' END
        AS housed_status,
    CASE lower(trim(coalesce(pqi_review, ''), $SPACE)) WHEN '' THEN '' WHEN 'no' THEN 'No' ELSE 'Yes' END AS pqi_review,
    CASE lower(trim(coalesce(peer_review, ''), $SPACE)) WHEN '' THEN '' WHEN 'no' THEN 'No' ELSE 'Yes' END
        AS peer_review
FROM enrollments
