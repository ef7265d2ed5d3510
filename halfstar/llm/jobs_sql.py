"""DuckDB reference queries for the :mod:`halfstar.llm.jobs` results expressible in plain SQL."""

from halfstar.llm.shingles import UNSPACED_SCRIPT_PATTERN, WORD_CHARACTER_PATTERN

BYTE_BALANCED_SHARDS = """
WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 16 AS size FROM documents
), placed AS (
    SELECT *, (2 * sum(size) OVER (ORDER BY doc_id) - size) * 40 // (2 * sum(size) OVER ()) AS shard
    FROM sized
)
SELECT doc_id, size, shard::INT AS shard,
       row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM placed
"""

CONTAINED_BENCHMARK_ITEMS = rf"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), words AS (
    SELECT is_item, id, regexp_replace(lower(text), '{UNSPACED_SCRIPT_PATTERN}', ' \0 ', 'g') AS spaced,
           regexp_extract_all(spaced, '{WORD_CHARACTER_PATTERN}+') AS w
    FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id, unnest(list_zip(w, w[2:], w[3:], w[4:], w[5:], true)) AS shingle
    FROM words
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
    FROM shingles WHERE is_item
), phrases AS (
    SELECT is_item, id, len(w) AS n_words, ' ' || array_to_string(w, ' ') || ' ' AS phrase
    FROM words
), leaks AS (
    SELECT id AS doc_id, item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY id, item_id, size HAVING containment >= 0.8
    UNION
    SELECT doc.id, item.id, 1
    FROM phrases doc JOIN phrases item ON contains(doc.phrase, item.phrase)
    WHERE NOT doc.is_item AND item.is_item AND item.n_words BETWEEN 1 AND 4
)
SELECT doc_id, count(item_id) > 0 AS contaminated,
       coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids,
       max(containment) AS containment
FROM (SELECT DISTINCT doc_id FROM documents) LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
"""
