WITH departed AS (
    SELECT client_id FROM enrollment_archive
    EXCEPT SELECT client_id FROM enrollment_archive WHERE export_date >= DATE '2026-05-04'
    EXCEPT SELECT client_id FROM enrollments
), stored AS (
    SELECT 'enrollment_archive' AS table_name, src_row, client_id FROM enrollment_archive
    UNION ALL SELECT 'legal_referrals', src_row, client_id FROM triage_referrals
)
SELECT table_name, src_row, client_id, count(*) AS copies
FROM stored ANTI JOIN departed USING (client_id)
GROUP BY ALL
