SELECT r.src_row AS referral_row, t.client_id, referral_date, e.src_row AS enrollment_row, program_name,
    (referral_date - begin_date)::INT AS days_after_begin
FROM legal_referrals r
JOIN triage_referrals t ON t.src_row = r.src_row AND outcome = 'received'
LEFT JOIN dedup_enrollments e ON e.client_id = t.client_id AND begin_date <= referral_date
QUALIFY row_number() OVER (PARTITION BY r.src_row ORDER BY begin_date DESC, e.src_row) = 1
