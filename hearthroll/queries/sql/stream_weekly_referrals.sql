WITH entries AS (
    SELECT DISTINCT client_ref, referral_status, referral_date, matter, outcome
    FROM legal_referrals JOIN triage_referrals USING (src_row)
    WHERE referral_date IS NOT NULL
)
SELECT date_trunc('week', referral_date)::DATE AS week_start, matter, count(*) AS referrals,
    count(*) FILTER (outcome = 'received') AS approved
FROM entries
GROUP BY ALL
