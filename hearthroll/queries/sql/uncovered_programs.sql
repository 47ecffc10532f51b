SELECT *
FROM program_sizes ANTI JOIN match_mask_rules USING (program_name)
WHERE NOT regexp_matches(program_name, 'SSVF|EHA|GPD|HCHV|HUD-CoC|CoC|ESG|PSH')
    AND EXISTS (SELECT * FROM tidy_mask_rules)
