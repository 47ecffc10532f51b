SELECT ['program_job', 'program', 'job', 'total'][grouping(program_name, staff_job_type) + 1] AS grain,
    program_name, staff_job_type, count(*) AS survivors,
    count(*) FILTER (pqi_review = 'Yes') AS pqi_yes, count(*) FILTER (pqi_review = 'No') AS pqi_no,
    count(*) FILTER (peer_review = 'Yes') AS peer_yes, count(*) FILTER (peer_review = 'No') AS peer_no,
    count(*) FILTER (pqi_review = 'Yes' AND peer_review = 'Yes') AS both_yes
FROM report_rows
GROUP BY CUBE (program_name, staff_job_type)
HAVING count(*) > 0
