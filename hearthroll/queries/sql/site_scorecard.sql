SELECT tab_name, count(*) AS survivors, count(DISTINCT client_id) AS distinct_clients,
    count(*) FILTER (overdue) AS overdue, count(*) FILTER (days_no_contact IS NULL) AS no_note,
    avg(days_no_contact) AS mean_days_no_contact,
    count(*) FILTER (housed_status = 'Housed') AS housed, count(*) FILTER (housed_status = 'Not Housed') AS not_housed,
    count(*) FILTER (legal_assistance = 'Received') AS legal,
    count(*) FILTER (pqi_review = 'Yes') AS pqi_done, count(*) FILTER (peer_review = 'Yes') AS peer_done
FROM report_rows JOIN tab_members USING (src_row)
WHERE supplied
GROUP BY tab_name
