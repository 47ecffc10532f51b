-- One row per program, matching rule and flag.
SELECT *
FROM (SELECT * FROM match_mask_rules JOIN program_sizes USING (program_name))
UNPIVOT (shown FOR flag_name IN (show_soar, show_subsidy, show_hudvash, show_recert, show_legal, show_housed))
