WITH RECURSIVE served AS (
    SELECT DISTINCT client_id, trim(assigned_staff, $SPACE) AS login_name
    FROM enrollments
    WHERE login_name NOT IN ('', 'intake_queue')
), personal AS (
    SELECT * FROM served QUALIFY count(*) OVER (PARTITION BY client_id) <= 20
), links AS (
    SELECT a.login_name AS reached, b.login_name AS linked
    FROM personal a JOIN personal b USING (client_id)
    GROUP BY ALL
    HAVING count(*) >= 3
), reach AS (
    SELECT login_name, login_name AS reached FROM served
    UNION
    SELECT login_name, linked FROM reach JOIN links USING (reached)
)
SELECT login_name, min(reached) AS team, count(*) AS team_size FROM reach GROUP BY login_name
