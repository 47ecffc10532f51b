-- Every export row with the survivor of its enrollment.
SELECT e.src_row, k.src_row AS kept_row
FROM enrollments e JOIN dedup_enrollments k
    ON e.client_id IS NOT DISTINCT FROM k.client_id AND e.program_name IS NOT DISTINCT FROM k.program_name
