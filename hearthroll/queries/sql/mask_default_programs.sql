WITH flagged AS (
    SELECT *,
        program_name IN ('All-District-Crisis-Line 4410', 'Alderwyn-Levy-RRH 4725', 'Tamberlow-Levy-Intake 4308')
            AS masked
    FROM dedup_enrollments JOIN recert_date USING (src_row)
)
SELECT src_row, client_id, program_name,
    if(masked, '', soar_connection) AS soar_connection,
    if(masked, '', shallow_subsidy) AS shallow_subsidy,
    if(masked, '', referred_hudvash) AS referred_hudvash,
    if(masked, NULL, last_recert_date) AS last_recert_date,
    if(masked, NULL, days_since_recert) AS days_since_recert
FROM flagged
