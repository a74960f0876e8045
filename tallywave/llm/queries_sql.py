"""DuckDB statements for those queries whose whole result SQL can state. The tests compare the two."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE
    texts AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
    sets AS (
        SELECT doc_id, list_distinct([
            array_to_string(words[i + 1 : i + 4], ' ') FOR i IN range(greatest(len(words) - 3, sign(len(words))))
        ]) AS shingles
        FROM texts
    ),
    postings AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other
        FROM postings AS a JOIN postings AS b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n, b.n
        HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM sets
        UNION
        SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
    )
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY ALL
"""

BENCHMARK_OVERLAP = f"""
WITH
    texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
    windows AS (
        SELECT item_id, unnest([words[i + 1 : i + 10] FOR i IN range(greatest(len(words) - 9, 1))]) AS passage
        FROM items WHERE len(words) > 0
    ),
    passages AS (
        SELECT doc_id, n, unnest(range(len(words) - n + 1)) AS start,
            unnest([words[i + 1 : i + n] FOR i IN range(len(words) - n + 1)]) AS passage
        FROM (SELECT *, unnest((SELECT list(DISTINCT len(passage)) FROM windows)) AS n FROM texts)
    ),
    hits AS (
        SELECT doc_id, item_id, unnest(range(start, start + n)) AS place FROM passages JOIN windows USING (passage)
    )
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, len(words)
"""
