SELECT DISTINCT client_id, 'Received' AS legal_assistance FROM triage_referrals WHERE outcome = 'received'
