SELECT src_row, client_id, e.program_name,
    if(NOT show_soar, '', soar_connection) AS soar_connection,
    if(NOT show_subsidy, '', shallow_subsidy) AS shallow_subsidy,
    if(NOT show_hudvash, '', referred_hudvash) AS referred_hudvash,
    if(NOT show_recert, NULL, last_recert_date) AS last_recert_date,
    if(NOT show_recert, NULL, days_since_recert) AS days_since_recert
FROM dedup_enrollments e
JOIN recert_date USING (src_row)
LEFT JOIN shown_fields f ON f.program_name = coalesce(e.program_name, '')
