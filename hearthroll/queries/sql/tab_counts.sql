SELECT tab_name, tab_order, layout, count(src_row) AS row_count,
    CASE layout WHEN 'location' THEN 21 WHEN 'reduced' THEN 13 ELSE 20 END AS column_count
FROM tab_catalog LEFT JOIN route_by_rules USING (tab_name)
GROUP BY ALL
