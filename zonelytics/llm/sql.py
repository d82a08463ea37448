"""DuckDB statements of what some corpus queries return, by the plainest route. Tests compare the two."""

EXACT_DUPLICATE_DOCUMENTS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW best AS (PARTITION BY content ORDER BY size DESC, doc_id)
"""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

DOCUMENT_CONTAMINATION_SQL = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS size
    FROM benchmark
), item_windows AS (
    SELECT item_id, size,
           unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE size > 0
), doc_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM item_windows)) AS size FROM docs)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS position
    FROM doc_windows JOIN item_windows USING (phrase)
), found AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

DOCUMENT_PERPLEXITIES_SQL = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), grams AS (
    SELECT *, lag(word) OVER reading AS previous, lag(word, 2) OVER reading AS earlier
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM docs)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY position)
), elsewhere AS (
    SELECT doc_id, position, count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS total,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS c1,
           count(previous) OVER (PARTITION BY word, previous)
               - count(previous) OVER (PARTITION BY word, previous, doc_id) AS c2,
           count(earlier) OVER (PARTITION BY word, previous, earlier)
               - count(earlier) OVER (PARTITION BY word, previous, earlier, doc_id) AS c3
    FROM grams
), scored AS (
    SELECT doc_id, least(position, 3) - CASE WHEN c3 > 0 THEN 3 WHEN c2 > 0 THEN 2 ELSE 1 END AS given_up,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER reading WHEN c2 > 0 THEN c2 / lag(c1) OVER reading
                ELSE (c1 + 1) / (total + 1) END AS ratio
    FROM elsewhere
    WINDOW reading AS (PARTITION BY doc_id ORDER BY position)
)
SELECT doc_id, count(ratio) AS n_words, coalesce(sum(log10(ratio * pow(0.4, given_up))), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity, count(*) FILTER (given_up > 0) AS n_backed_off
FROM docs LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
"""
