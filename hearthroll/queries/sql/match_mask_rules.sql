SELECT program_name, rule_no, COLUMNS('^show_')
FROM program_sizes JOIN tidy_mask_rules
    ON CASE WHEN searches THEN regexp_matches(program_name, pattern, 'i') ELSE program_name = pattern END
