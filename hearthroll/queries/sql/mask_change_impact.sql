WITH flags AS (
    SELECT *,
        program_name IN ('All-District-Crisis-Line 4410', 'Alderwyn-Levy-RRH 4725', 'Tamberlow-Levy-Intake 4308') AS hid
    FROM (SELECT * FROM program_sizes LEFT JOIN shown_fields USING (program_name))
    UNPIVOT INCLUDE NULLS (shown FOR flag_name IN (show_soar, show_subsidy, show_hudvash, show_recert))
)
SELECT program_name, flag_name, if(hid, 'reveal', 'hide') AS movement, survivors
FROM flags
WHERE hid = coalesce(shown, true)
