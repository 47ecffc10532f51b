SELECT tab_name, tab_order,
    row_number() OVER (
        PARTITION BY tab_name ORDER BY program_name NULLS LAST, event_key NULLS LAST, client_id NULLS LAST
    ) AS row_no,
    r.* EXCLUDE (src_row, event_key, overdue, login_name) REPLACE (
        if(layout = 'reduced', NULL, move_in_date) AS move_in_date,
        if(layout = 'reduced', NULL, last_recert_date) AS last_recert_date,
        if(layout = 'reduced', NULL, days_since_recert) AS days_since_recert,
        if(layout = 'reduced', NULL, shallow_subsidy) AS shallow_subsidy,
        if(layout = 'reduced', NULL, referred_hudvash) AS referred_hudvash,
        if(layout = 'reduced', NULL, soar_connection) AS soar_connection,
        if(layout = 'reduced', NULL, housed_status) AS housed_status,
        if(layout = 'location', office_location, NULL) AS office_location
    )
FROM report_rows r JOIN tab_members USING (src_row) JOIN tab_catalog USING (tab_name)
WHERE supplied = EXISTS (SELECT * FROM routing_rules)
