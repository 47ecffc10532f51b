WITH votes AS (
    SELECT *, NOT shown AND flag_name NOT IN ('show_legal', 'show_housed') AS blanks,
        count(*) FILTER (NOT shown) OVER (PARTITION BY program_name, flag_name) AS noes
    FROM mask_rule_flags
)
SELECT rule_no, count(DISTINCT program_name) AS programs,
    coalesce(sum(survivors) FILTER (flag_name = 'show_soar'), 0)::BIGINT AS survivors,
    coalesce(sum(survivors) FILTER (blanks), 0)::BIGINT AS masked_cells,
    coalesce(sum(survivors) FILTER (blanks AND noes = 1), 0)::BIGINT AS sole_cells
FROM tidy_mask_rules LEFT JOIN votes USING (rule_no)
GROUP BY rule_no
