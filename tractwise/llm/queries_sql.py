"""Exact, brute-force DuckDB SQL reference queries for part of :mod:`tractwise.llm.queries`."""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           nullif(max(page_id) FILTER (payload_bytes >= 1000) OVER (PARTITION BY payload), page_id)
               AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, 'ok' AS status
FROM payloads
"""

_LOWERCASE_TEXT = """
translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_ALPHANUMERIC_TOKENS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_TOKENS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id::VARCHAR AS item, width,
           unnest([words[i:i + width - 1] for i in range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0
),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS first,
           unnest([words[i:i + width - 1] for i in range(1, len(words) - width + 2)]) AS run
    FROM docs, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item, unnest(range(first, first + width)) AS word
          FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

# Computes connected ``components`` by traversing ``links (a, b)`` from every id in ``nodes``.
_COMPONENTS_CTE = """
reached AS (
    SELECT id, id AS other FROM nodes UNION SELECT id, b FROM reached JOIN links ON other = a
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE nodes AS (
    SELECT doc_id AS id, len(shingles) AS n, shingles
    FROM (SELECT doc_id, {_WHITESPACE_TOKENS} AS words,
                 if(len(words) < 2, words, list_distinct(
                     [pair[1] || ' ' || pair[2] for pair in list_zip(words, words[2:], true)]
                 )) AS shingles
          FROM documents)
),
postings AS (SELECT id, n, unnest(shingles) AS shingle FROM nodes),
links AS (
    SELECT x.id AS a, y.id AS b FROM postings x JOIN postings y USING (shingle)
    GROUP BY x.id, y.id, x.n, y.n HAVING 100 * count(*) >= 80 * (x.n + y.n - count(*))
), {_COMPONENTS_CTE}
SELECT id AS doc_id, n AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x for x in v if isfinite(x)]) = len(v) AND len([x for x in v if x <> 0]) > 0
),
links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.id <> y.id AND if(len(x.v) = len(y.v), list_cosine_similarity(x.v, y.v) >= 0.98, false)
), {_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id,
       id = component_id AS kept
FROM components
"""
