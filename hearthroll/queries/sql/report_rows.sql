-- The report, followed by the survivor's own columns that other results need.
SELECT e.client_id, first_name, last_name, family_members, e.program_name, begin_date, days_enrolled, move_in_date,
    s.assigned_staff, staff_job_type, last_recert_date, m.days_since_recert, m.shallow_subsidy, m.referred_hudvash,
    m.soar_connection, legal_assistance, days_no_contact, housed_status, h.pqi_review, h.peer_review,
    office_location, src_row, event_key, overdue, trim(coalesce(e.assigned_staff, ''), $SPACE) AS login_name
FROM dedup_enrollments e
JOIN resolve_staff s USING (src_row)
JOIN mask_fields m USING (src_row)
JOIN join_legal USING (src_row)
JOIN days_without_contact USING (src_row)
JOIN housing_and_reviews h USING (src_row)
