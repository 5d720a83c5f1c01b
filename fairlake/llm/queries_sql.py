"""DuckDB reference queries for some of the reports, written against the ``documents`` view."""

_LOWERCASE_TEXT_SQL = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

# Covers only the license_scan columns that describe the base phrases.
BASE_LICENSE_PHRASES_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), phrases(label, phrase) AS (
    VALUES ('mit', 'under the mit license'), ('apache-2', 'apache license version 2'),
        ('cc-by-nc', 'cc by nc')
), grams AS (
    SELECT doc_id, unnest(range(len(words))) AS start,
        unnest([concat_ws(' ', g[1], g[2], g[3], g[4], '')
            FOR g IN list_zip(words, words[2:], words[3:], words[4:])]) AS gram
    FROM split
), places AS (
    SELECT doc_id, start, label FROM grams JOIN phrases ON starts_with(gram, phrase || ' ')
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base,
    min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id, len(words)
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), pairs AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS next_word
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM pairs WHERE next_word IS NOT NULL OR n_words = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
    doc_id = max(doc_id) OVER same_text AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""
