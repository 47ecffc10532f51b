SELECT tab_name, tab_order, layout FROM report_tabs
UNION ALL
SELECT tab_name, ((SELECT max(tab_order) FROM report_tabs) + row_number() OVER (ORDER BY tab_name))::INT, 'full'
FROM (SELECT tab_name FROM routing_rules WHERE trim(tab_name, $SPACE) != '' EXCEPT SELECT tab_name FROM report_tabs)
