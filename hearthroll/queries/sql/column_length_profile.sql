SELECT tab_name, header,
    max(if(row_no > 0 AND cell != '' AND position IN (6, 8, 12), 19, length(cell)))::INT AS longest,
    least(greatest(longest, if(header = 'Program Name', 40, 8)) + 2, 50) AS width
FROM shown_cells
GROUP BY tab_name, header
