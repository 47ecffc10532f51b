SELECT src_row,
    CASE WHEN trunc(days_since_recert)
            BETWEEN DATE '2026-06-01' - DATE '9999-12-31' AND DATE '2026-06-01' - DATE '0001-01-01'
        THEN DATE '2026-06-01' - trunc(days_since_recert)::INT
    END AS last_recert_date
FROM enrollments
