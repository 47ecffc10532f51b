SELECT program_name, column_name, count(*) AS row_count, count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (trim(cell, $SPACE) = '') AS blank_count,
    count(*) FILTER (trim(cell, $SPACE) NOT IN ('', cell)) AS padded_count,
    count(DISTINCT cell) AS distinct_count
FROM export_cells
GROUP BY ALL
