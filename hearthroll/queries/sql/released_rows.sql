-- The rows of the pseudonymous extract, with the client's id in place of the token.
WITH traits AS (
    SELECT client_id, program_name, year(begin_date)::INT AS begin_year,
        CASE WHEN family_members > 3 THEN 3 WHEN family_members >= 1 THEN family_members END AS household,
        housed_status, legal_assistance, overdue
    FROM report_rows WHERE client_id IS NOT NULL
),
first_try AS (
    SELECT *, count(DISTINCT client_id) OVER (PARTITION BY program_name, begin_year, household) >= 11 AS shows_three
    FROM traits
),
second_try AS (
    SELECT *, shows_three OR count(DISTINCT client_id) OVER (PARTITION BY shows_three, program_name, begin_year) >= 11
        AS shows_two
    FROM first_try
),
third_try AS (
    SELECT *, shows_two OR count(DISTINCT client_id) OVER (PARTITION BY shows_two, program_name) >= 11 AS shows_one
    FROM second_try
)
SELECT client_id, if(shows_one, program_name, NULL) AS program_name, if(shows_two, begin_year, NULL) AS begin_year,
    if(shows_three, household, NULL) AS household, 3 - shows_one::INT - shows_two::INT - shows_three::INT AS hidden_traits,
    housed_status, legal_assistance, overdue
FROM third_try
QUALIFY shows_one OR count(DISTINCT client_id) OVER (PARTITION BY shows_one) >= 11
