SELECT supplied, tab_name, src_row
FROM route_tests
GROUP BY ALL
HAVING bool_or(effect = 'include' AND passed)
    AND NOT bool_or(effect = 'exclude' AND passed)
    AND bool_and(effect != 'require' OR passed)
UNION ALL
SELECT unnest([true, false]), 'All', src_row FROM dedup_enrollments
