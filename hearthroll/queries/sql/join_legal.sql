SELECT src_row, client_id, program_name,
    CASE WHEN client_id IN (SELECT client_id FROM triage_referrals WHERE outcome = 'received')
        THEN 'Received' ELSE ''
    END AS legal_assistance
FROM dedup_enrollments
