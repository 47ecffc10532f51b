SELECT login_name, count(*) AS survivors, count(DISTINCT program_name) AS programs,
    (SELECT min(known.login_name) FROM roster_last_wins known WHERE lower(known.login_name) = lower(r.login_name))
        AS suggested_login
FROM report_rows r ANTI JOIN roster_last_wins USING (login_name)
WHERE login_name != ''
GROUP BY login_name
