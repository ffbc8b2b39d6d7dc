"""DuckDB reference queries for the exact jobs, written without signatures, tiling or an index."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_TOKENS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, {_WHITESPACE_TOKENS} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT node, concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own) shingle
    FROM (SELECT node, len(words) AS length, unnest(words) AS word,
                 unnest(range(len(words))) AS place
          FROM texts)
    WINDOW own AS (PARTITION BY node ORDER BY place)
    QUALIFY place = 0 OR place + 3 <= length),
sizes AS (SELECT node, count(*) AS size FROM shingles GROUP BY node),
overlap AS (
    SELECT x.node AS a, y.node AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM overlap JOIN sizes x ON x.node = a JOIN sizes y ON y.node = b
    WHERE 100 * shared >= 85 * (x.size + y.size - shared)),
reached(node, doc_id) AS (
    SELECT node, doc_id FROM texts
    UNION SELECT links.b, reached.doc_id FROM reached JOIN links ON links.a = reached.node),
named AS (SELECT node, min(doc_id) AS component_id FROM reached GROUP BY node)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts JOIN named USING (node) LEFT JOIN sizes USING (node)
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents),
items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item, {_ALPHANUMERIC_TOKENS} AS words,
           least(len(words), 10) AS width
    FROM benchmark WHERE width > 0),
phrases AS (
    SELECT DISTINCT item, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')))
        AS phrase
    FROM items),
windows AS (
    SELECT node, width, unnest(range(1, len(words) - width + 2)) AS place, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')))
        AS phrase
    FROM texts, (SELECT DISTINCT width FROM items)),
hits AS (
    SELECT node, item, unnest(range(place, place + width)) AS word
    FROM windows JOIN phrases USING (phrase)),
totals AS (
    SELECT node, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY node)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, totals.node IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (node)
"""
