-- DuckDB's levenshtein counts bytes, so it only narrows the search; the one edit is confirmed by characters.
WITH programs AS (
    SELECT program_name, lower(trim(program_name, $SPACE)) AS folded, count(*) AS total
    FROM enrollments
    WHERE folded != ''
    GROUP BY ALL
)
SELECT v.program_name, v.total AS variant_rows, c.program_name AS likely_name, c.total AS likely_rows,
    (v.folded != c.folded)::INT AS distance
FROM programs v JOIN programs c ON c.total >= 10 * v.total AND levenshtein(v.folded, c.folded) <= 4
WHERE list_bool_or([
    v.folded[:i] = c.folded[:i] AND (v.folded[i + 2:] IN (c.folded[i + 1:], c.folded[i + 2:])
        OR v.folded[i + 1:] = c.folded[i + 2:])
    FOR i IN range(length(v.folded) + 1)
])
QUALIFY row_number() OVER (PARTITION BY v.program_name ORDER BY distance, c.total DESC, c.program_name) = 1
