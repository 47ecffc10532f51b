WITH outcomes AS (
    SELECT own.rule_no, own.passed,
        bool_or(o.effect = 'include' AND o.passed)
            AND bool_and(o.effect = 'include' OR o.passed = (o.effect = 'require'))
            AS with_rule,
        bool_or(o.rule_no != own.rule_no AND o.effect = 'include' AND o.passed)
            AND bool_and(o.rule_no = own.rule_no OR o.effect = 'include' OR o.passed = (o.effect = 'require'))
            AS without_rule
    FROM route_tests own JOIN route_tests o USING (supplied, tab_name, src_row)
    WHERE supplied
    GROUP BY own.rule_no, own.passed, src_row
)
SELECT rule_no,
    CASE
        WHEN trim(coalesce(tab_name, ''), $SPACE) = '' OR tab_name = 'All' THEN 'ignored'
        WHEN match_type IN ('prefix', 'contains', 'location_contains') THEN 'include'
        WHEN match_type IN ('exclude_contains', 'require_contains') THEN split_part(match_type, '_', 1)
        ELSE 'ignored'
    END AS effect,
    count(*) FILTER (passed) AS matched,
    count(*) FILTER (with_rule != without_rule) AS decisive
FROM routing_rules LEFT JOIN outcomes USING (rule_no)
GROUP BY ALL
