"""Brute-force DuckDB reference queries for the contamination and duplicate grouping jobs."""

CONTAMINATION_BY_DOCUMENT = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[i:i + 9], ' ')
            FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS run
    FROM worded WHERE kind = 'item' AND len(words) > 0
), runs AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - width + 2)) AS first_word,
        unnest([array_to_string(words[i:i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM worded, (SELECT DISTINCT width FROM windows) WHERE kind = 'document'
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit,
        list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word
        FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON id = hits.doc_id WHERE kind = 'document'
"""

DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, least(len(words), greatest(len(words) - 4, 1)) + 1)]) AS shingles
    FROM worded
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM members a JOIN members b USING (shingle)
    GROUP BY here, there, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, there FROM reached JOIN links ON other = here
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
    USING (doc_id)
"""
