SELECT program_name, date_trunc('quarter', begin_date)::DATE AS begin_quarter, count(*) AS survivors,
    count(move_in_date) AS housed, count(move_in_date) / count(*) AS housed_share,
    median(move_in_date - begin_date) FILTER (move_in_date >= begin_date) AS median_wait
FROM dedup_enrollments
WHERE program_name ILIKE '%rrh%'
GROUP BY ALL
