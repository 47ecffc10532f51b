WITH moves AS (
    SELECT lag(program_name) OVER path AS from_program, program_name AS to_program,
        begin_date - lag(begin_date) OVER path AS waited
    FROM dedup_enrollments
    WHERE client_id IS NOT NULL AND program_name IS NOT NULL AND begin_date IS NOT NULL
    WINDOW path AS (PARTITION BY client_id ORDER BY begin_date, program_name)
)
SELECT from_program, to_program, count(*) AS transfers, avg(waited) AS mean_days,
    count(*) / sum(count(*)) OVER (PARTITION BY from_program) AS share
FROM moves
WHERE from_program IS NOT NULL
GROUP BY from_program, to_program
