WITH RECURSIVE identities AS (
    SELECT DISTINCT client_id, begin_date,
        lower(trim(first_name, $SPACE)) AS given, lower(trim(last_name, $SPACE)) AS family
    FROM enrollments
    WHERE client_id IS NOT NULL AND given != '' AND family != ''
), links AS (
    SELECT DISTINCT a.client_id AS reached, b.client_id AS linked
    FROM identities a JOIN identities b USING (given, family, begin_date)
), reach AS (
    SELECT client_id, client_id AS reached FROM enrollments WHERE client_id IS NOT NULL
    UNION
    SELECT client_id, linked FROM reach JOIN links USING (reached)
)
SELECT client_id, min(reached) AS person_id, count(*) AS person_ids FROM reach GROUP BY client_id
