SELECT src_row, client_id, e.program_name,
    if(NOT show_legal, '', legal_assistance) AS legal_assistance,
    if(NOT show_housed, '', housed_status) AS housed_status
FROM join_legal e
JOIN housing_and_reviews USING (src_row)
LEFT JOIN shown_fields f ON f.program_name = coalesce(e.program_name, '')
