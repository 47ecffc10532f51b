"""Corpus queries restated as plain DuckDB SQL over tables with unique ids. The tests compare both."""

REPEATED_BYTES_SQL = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
places AS (SELECT doc_id, bytes, unnest(range(1, octet_length(bytes) + 1)) AS place FROM texts),
strings AS (SELECT doc_id, place, bytes[place:place + 49] AS piece FROM places),
judged AS (
    SELECT doc_id, place, hex(piece[1:1]) AS digits,
        octet_length(piece) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY piece) AS is_copy
    FROM strings
),
covered AS (
    SELECT *, bool_or(is_copy) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed FROM judged
),
runs AS (
    SELECT *, is_removed AND NOT lag(is_removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens_span
    FROM covered
)
SELECT doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (opens_span) AS n_spans,
    sha256(unhex(coalesce(string_agg(digits, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
),
items AS (SELECT item_id, words, least(len(words), 10) AS width FROM texts WHERE doc_id IS NULL AND len(words) > 0),
windows AS (
    SELECT item_id, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase FROM items
),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE doc_id IS NOT NULL
),
following_words AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM places
),
widths AS (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM following_words),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS word_no
    FROM widths JOIN windows ON words[1:width] = phrase
),
totals AS (
    SELECT doc_id, count(DISTINCT word_no) AS hit, count(DISTINCT item_id) AS found,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(found, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
"""
