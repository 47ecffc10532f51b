SELECT program_name, survivors, list(DISTINCT rule_no ORDER BY rule_no) AS rules,
    list_filter(
        ['show_soar', 'show_subsidy', 'show_hudvash', 'show_recert', 'show_legal', 'show_housed'],
        lambda flag: list_contains(list(flag_name) FILTER (NOT shown), flag)
    ) AS hidden_flags
FROM mask_rule_flags
GROUP BY program_name, survivors
