SELECT (SELECT count(*) FROM enrollments) AS enrollment_rows,
    (SELECT count(*) FROM legal_referrals) AS referral_rows,
    (SELECT count(*) FROM routing_rules) AS routing_rule_count,
    (SELECT count(*) FROM tidy_mask_rules) AS mask_rule_count,
    (SELECT count(DISTINCT client_id) FROM triage_referrals WHERE outcome = 'received') AS approved_clients,
    (SELECT count(*) FROM roster_last_wins) AS roster_entries,
    (SELECT count(*) FROM resolve_staff WHERE staff_job_type != '') AS rows_with_job_type,
    count(*) AS survivors,
    (SELECT count(*) FROM enrollments) - count(*) AS duplicates_removed,
    count(*) FILTER (legal_assistance = 'Received') AS legal_matched,
    count(*) FILTER (legal_assistance = '') AS legal_unmatched,
    count(days_no_contact) AS notes_present,
    count(*) FILTER (days_no_contact IS NULL) AS notes_blank,
    (SELECT count(DISTINCT program_name) FROM match_mask_rules) AS covered_programs,
    (SELECT coalesce(sum(masked_cells), 0)::BIGINT FROM mask_rule_impact) AS masked_cells
FROM report_rows
