SELECT *, CASE WHEN event_label = 'At Exit' THEN 'ZAT Exit' ELSE event_label END AS event_key
FROM enrollments
QUALIFY row_number() OVER (PARTITION BY client_id, program_name ORDER BY event_key NULLS LAST, src_row) = 1
