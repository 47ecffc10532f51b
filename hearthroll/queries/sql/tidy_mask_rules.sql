SELECT rule_no, trim(program_pattern, $SPACE) AS pattern,
    coalesce(lower(trim(match_type, $SPACE)) = 'contains', false) AS searches,
    lower(trim(coalesce(COLUMNS('^show_'), ''), $SPACE)) NOT IN ('no', 'n', 'false', '0')
FROM mask_rules
WHERE pattern != ''
