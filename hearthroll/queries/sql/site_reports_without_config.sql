SELECT tab_name, tab_order,
    row_number() OVER (
        PARTITION BY tab_name ORDER BY e.program_name NULLS LAST, event_key NULLS LAST, e.client_id NULLS LAST
    ) AS row_no,
    e.client_id, first_name, last_name, family_members, e.program_name, begin_date, days_enrolled,
    if(layout = 'reduced', NULL, move_in_date) AS move_in_date, assigned_staff, '' AS staff_job_type,
    if(layout = 'reduced', NULL, last_recert_date) AS last_recert_date,
    if(layout = 'reduced', NULL, m.days_since_recert) AS days_since_recert,
    if(layout = 'reduced', NULL, m.shallow_subsidy) AS shallow_subsidy,
    if(layout = 'reduced', NULL, m.referred_hudvash) AS referred_hudvash,
    if(layout = 'reduced', NULL, m.soar_connection) AS soar_connection,
    legal_assistance, days_no_contact, if(layout = 'reduced', NULL, housed_status) AS housed_status,
    h.pqi_review, h.peer_review, if(layout = 'location', office_location, NULL) AS office_location
FROM dedup_enrollments e
JOIN mask_default_programs m USING (src_row)
JOIN join_legal USING (src_row)
JOIN days_without_contact USING (src_row)
JOIN housing_and_reviews h USING (src_row)
JOIN tab_members USING (src_row)
JOIN report_tabs USING (tab_name)
WHERE NOT supplied
