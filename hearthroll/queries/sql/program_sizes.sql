SELECT coalesce(program_name, '') AS program_name, count(*) AS survivors FROM dedup_enrollments GROUP BY 1
