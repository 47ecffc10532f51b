SELECT a.tab_name AS tab_a, b.tab_name AS tab_b,
    count(*) FILTER (a.src_row = b.src_row) AS shared_survivors, count(DISTINCT a.client_id) AS shared_clients
FROM route_by_rules a JOIN route_by_rules b ON a.client_id IS NOT DISTINCT FROM b.client_id AND a.tab_name < b.tab_name
WHERE 'All' NOT IN (a.tab_name, b.tab_name)
GROUP BY ALL
HAVING shared_survivors + shared_clients > 0
