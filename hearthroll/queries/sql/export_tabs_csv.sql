SELECT tab_name, row_no, list(cell ORDER BY position) AS cells FROM shown_cells GROUP BY ALL
