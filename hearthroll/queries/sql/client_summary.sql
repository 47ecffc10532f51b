WITH clients AS (
    SELECT client_id, count(*) AS programs, min(begin_date) AS first_begin_date,
        min(days_no_contact) AS days_no_contact,
        coalesce(min(days_no_contact) > 30, false) AS overdue_everywhere, bool_or(housed_status = 'Housed') AS housed,
        bool_or(legal_assistance = 'Received') AS legal
    FROM report_rows
    GROUP BY client_id
), tabs AS (
    SELECT client_id, coalesce(list(DISTINCT tab_name ORDER BY tab_name) FILTER (tab_name != 'All'), []) AS site_tabs
    FROM route_by_rules
    GROUP BY client_id
)
SELECT * FROM clients JOIN tabs USING (client_id)
