-- The report of every standing export on its own date.
WITH hidden AS (
    SELECT src_row, bool_and(COLUMNS('^show_'))
    FROM archived_survivors JOIN tidy_mask_rules ON CASE
        WHEN searches THEN regexp_matches(coalesce(program_name, ''), pattern, 'i') ELSE program_name = pattern
    END
    GROUP BY src_row
)
SELECT src_row, export_date, export_no, client_id, first_name, last_name, family_members, program_name, begin_date,
    days_enrolled, move_in_date, coalesce(full_name, assigned_staff) AS assigned_staff,
    coalesce(job_type, '') AS staff_job_type,
    CASE WHEN show_recert IS NOT FALSE
            AND trunc(a.days_since_recert) BETWEEN export_date - DATE '9999-12-31' AND export_date - DATE '0001-01-01'
        THEN export_date - trunc(a.days_since_recert)::INT
    END AS last_recert_date,
    if(NOT show_recert, NULL, days_since_recert) AS days_since_recert,
    if(NOT show_subsidy, '', shallow_subsidy) AS shallow_subsidy,
    if(NOT show_hudvash, '', referred_hudvash) AS referred_hudvash,
    if(NOT show_soar, '', soar_connection) AS soar_connection,
    if(client_id IN (SELECT client_id FROM triage_referrals WHERE outcome = 'received'), 'Received', '')
        AS legal_assistance,
    gap AS days_no_contact,
    if(program_name ILIKE '%rrh%', if(move_in_date IS NULL, 'Not Housed', 'Housed'), '') AS housed_status,
    CASE lower(trim(coalesce(COLUMNS('_review'), ''), $SPACE)) WHEN '' THEN '' WHEN 'no' THEN 'No' ELSE 'Yes' END
FROM archived_survivors a LEFT JOIN roster_last_wins USING (login_name) LEFT JOIN hidden USING (src_row)
