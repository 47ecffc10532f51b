SELECT src_row, coalesce(full_name, assigned_staff) AS assigned_staff, coalesce(job_type, '') AS staff_job_type,
    login_name IS NOT NULL AS in_roster
FROM enrollments LEFT JOIN roster_last_wins ON trim(assigned_staff, $SPACE) = login_name
