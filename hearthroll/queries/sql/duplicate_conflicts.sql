WITH conflicts AS (
    SELECT program_name, column_name, kept_row, bool_or(src_row = kept_row AND cell IS NULL) AS lost
    FROM export_cells JOIN kept_rows USING (src_row)
    WHERE column_name != 'event_label'
    GROUP BY ALL
    HAVING count(DISTINCT [cell]) > 1
)
SELECT program_name, column_name, count(*) AS conflicting, count(*) FILTER (lost) AS lost_values
FROM conflicts
GROUP BY ALL
