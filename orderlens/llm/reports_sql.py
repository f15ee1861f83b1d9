"""Independent DuckDB reference queries for the results that the corpus reports compute exactly."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_TOKENS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM items WHERE n > 0
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS ten
    FROM words
),
phrases AS (
    SELECT doc_id, place, n, array_to_string(ten[1:n], ' ') AS phrase FROM ahead, (SELECT DISTINCT n FROM windows)
),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + n)) AS place FROM phrases JOIN windows USING (n, phrase)),
found AS (SELECT doc_id, count(DISTINCT place) AS n, list_sort(list(DISTINCT item_id)) AS ids FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_TOKENS} AS words FROM documents),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
),
reached AS (SELECT doc_id, doc_id AS one FROM sizes UNION SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, n_shingles, min(one) AS component_id, min(one) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

EXACT_LICENSE_PHRASES = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 3 FOLLOWING) AS four
    FROM words
),
places AS (
    SELECT doc_id, place, CASE
        WHEN four = ['under', 'the', 'mit', 'license'] THEN 'mit'
        WHEN four = ['apache', 'license', 'version', '2'] THEN 'apache-2'
        WHEN four[1:3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc'
    END AS label
    FROM ahead WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id, n_words
"""

# DuckDB has no CRC-32, so the caller passes the held-out document IDs as the only query parameter.
UNIGRAM_SCORES = f"""
WITH tokens AS (SELECT doc_id, unnest(list_append({_TOKENS}, ' end')) AS token FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT list_contains($1, doc_id) GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, list_contains($1, doc_id) AS held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, n
"""
