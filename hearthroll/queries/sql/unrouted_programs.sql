SELECT program_name,
    count(*) FILTER (src_row NOT IN (SELECT src_row FROM route_by_rules WHERE tab_name != 'All')) AS unrouted,
    count(*) AS survivors
FROM dedup_enrollments
GROUP BY program_name
HAVING unrouted > 0
