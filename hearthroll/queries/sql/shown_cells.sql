-- Every cell of every tab as text; row 0 holds the headers.
WITH lines AS (
    SELECT tab_name, row_no, [
        client_id::TEXT, first_name, last_name, family_members::TEXT, program_name, strftime(begin_date, '%m/%d/%Y'),
        days_enrolled::TEXT, strftime(move_in_date, '%m/%d/%Y'), assigned_staff, office_location, staff_job_type,
        strftime(last_recert_date, '%m/%d/%Y'),
        if(isfinite(days_since_recert), regexp_replace(days_since_recert::TEXT, '\.0$', ''), NULL),
        shallow_subsidy, referred_hudvash, soar_connection, legal_assistance, days_no_contact::TEXT, housed_status,
        pqi_review, peer_review
    ] AS texts
    FROM site_reports
    UNION ALL
    SELECT tab_name, 0, NULL FROM tab_catalog
)
SELECT tab_name, row_no, position, header, if(row_no = 0, header, coalesce(texts[position], '')) AS cell
FROM lines JOIN tab_catalog USING (tab_name) JOIN layout_columns USING (layout)
