-- Whether each survivor passes each rule that is not ignored, of the supplied and of the default routes.
WITH rules AS (
    SELECT true AS supplied, rule_no, tab_name, match_type, coalesce(match_value, '') AS value, '(?i)' AS flags
    FROM routing_rules
    UNION ALL
    SELECT false, rule_no, tab_name, match_type, match_value, if(case_sensitive, '', '(?i)') FROM default_routes
)
SELECT supplied, rule_no, tab_name, src_row,
    CASE match_type WHEN 'exclude_contains' THEN 'exclude' WHEN 'require_contains' THEN 'require' ELSE 'include' END
        AS effect,
    CASE match_type
        WHEN 'prefix' THEN starts_with(coalesce(program_name, ''), value)
        WHEN 'location_contains' THEN regexp_matches(coalesce(office_location, ''), flags || value)
        ELSE regexp_matches(coalesce(program_name, ''), flags || value)
    END AS passed
FROM dedup_enrollments, rules
WHERE trim(tab_name, $SPACE) != '' AND tab_name != 'All'
    AND match_type IN ('prefix', 'contains', 'location_contains', 'exclude_contains', 'require_contains')
