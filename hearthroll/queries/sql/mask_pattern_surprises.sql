SELECT rule_no, program_name,
    CASE
        WHEN NOT regexp_matches(program_name, pattern, 'i') THEN 'literal_missed'
        WHEN regexp_full_match(pattern, '\pL+([ -]\pL+)*')
            AND NOT regexp_matches(program_name, '(^|\PL)' || pattern || '($|\PL)', 'i') THEN 'inside_word'
    END AS surprise,
    survivors
FROM program_sizes JOIN tidy_mask_rules ON searches AND contains(lower(program_name), lower(pattern))
WHERE surprise IS NOT NULL
