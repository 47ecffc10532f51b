SELECT client_id, 'Received' AS legal_assistance, count(*) AS approvals, min(referral_date) AS first_referral_date
FROM legal_referrals JOIN triage_referrals USING (src_row)
WHERE outcome = 'received'
GROUP BY client_id
