SELECT program_name, flag_name,
    list(rule_no ORDER BY rule_no) FILTER (NOT shown) AS no_rules,
    list(rule_no ORDER BY rule_no) FILTER (shown) AS yes_rules,
    survivors
FROM mask_rule_flags
GROUP BY ALL
HAVING count(DISTINCT shown) = 2
