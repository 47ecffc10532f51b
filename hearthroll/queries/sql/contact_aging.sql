SELECT program_name, office_location,
    count(*) FILTER (days_no_contact IS NULL) AS no_note,
    count(*) FILTER (days_no_contact < 0) AS under_0,
    count(*) FILTER (days_no_contact BETWEEN 0 AND 30) AS days_0_30,
    count(*) FILTER (days_no_contact BETWEEN 31 AND 60) AS days_31_60,
    count(*) FILTER (days_no_contact BETWEEN 61 AND 90) AS days_61_90,
    count(*) FILTER (days_no_contact > 90) AS over_90
FROM report_rows
GROUP BY ALL
