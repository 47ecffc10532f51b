-- The flags in force for each program that a rule, or else the built-in list, says something about.
SELECT program_name, bool_and(COLUMNS('^show_')) FROM match_mask_rules GROUP BY program_name
UNION ALL
SELECT unnest(['All-District-Crisis-Line 4410', 'Alderwyn-Levy-RRH 4725', 'Tamberlow-Levy-Intake 4308']),
    false, false, false, false, true, true
WHERE NOT EXISTS (SELECT * FROM tidy_mask_rules)
