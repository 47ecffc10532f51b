WITH meant AS (
    SELECT src_row, referral_status, client_id AS exact_id,
        coalesce(client_id, try_cast(
            regexp_extract(trim(replace(client_ref, ',', ''), $SPACE), '^[A-Za-z]*[-#: ]*(\d{1,18})$', 1) AS BIGINT
        )) AS client_id
    FROM legal_referrals JOIN triage_referrals USING (src_row)
    WHERE lower(trim(referral_status, $SPACE)) = 'approved'
)
SELECT client_id, count(*) FILTER (referral_status != 'Approved') AS sloppy_status,
    count(*) FILTER (exact_id IS NULL) AS sloppy_id, min(src_row) AS first_row
FROM meant
WHERE client_id IN (SELECT client_id FROM join_legal WHERE legal_assistance = '')
GROUP BY client_id
