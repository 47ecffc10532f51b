WITH enrolled AS (
    SELECT client_id, count(*) AS enrolled_in FROM dedup_enrollments GROUP BY client_id
), referred AS (
    SELECT client_id, count(*) AS made, count(*) FILTER (outcome = 'received') AS granted
    FROM triage_referrals
    GROUP BY client_id
)
SELECT client_id,
    coalesce(enrolled_in, 0) AS programs, coalesce(made, 0) AS referrals, coalesce(granted, 0) AS approved,
    CASE 0 WHEN programs THEN 'not_enrolled' WHEN referrals THEN 'never_referred' WHEN approved THEN 'not_approved'
        ELSE 'received'
    END AS finding
FROM enrolled FULL JOIN referred USING (client_id)
WHERE client_id IS NOT NULL
