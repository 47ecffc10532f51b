-- Every archived survivor on every tab that the supplied rules give it.
WITH tests AS (
    SELECT src_row, tab_name, match_type, coalesce(match_value, '') AS value,
        coalesce(if(match_type = 'location_contains', office_location, program_name), '') AS subject,
        if(match_type LIKE '%contains', regexp_matches(subject, value, 'i'), starts_with(subject, value))
            AS passed
    FROM archived_survivors, routing_rules
    WHERE trim(tab_name, $SPACE) != '' AND tab_name != 'All'
), members AS (
    SELECT src_row, tab_name
    FROM tests
    GROUP BY ALL
    HAVING count(*) FILTER (match_type IN ('prefix', 'contains', 'location_contains') AND passed) > 0
        AND count(*) FILTER (match_type = if(passed, 'exclude_contains', 'require_contains')) = 0
    UNION ALL
    SELECT src_row, 'All' FROM archived_survivors
)
SELECT * FROM members JOIN archived_survivors USING (src_row)
