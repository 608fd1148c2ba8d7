"""Brute-force DuckDB reference implementations of the predefined queries, used by the tests to verify results."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_TERMS = (
    r"regexp_extract_all(replace(lower(coalesce(text, '')), 'ß', 'ss'), '[\pL\pM\pN]+')"
)

REPEATED_WORD_REMOVAL = f"""
WITH split AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS words FROM documents),
placed AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS sequence, count(*) OVER ahead = 35 AS is_whole FROM placed
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
counted AS (SELECT doc, word, place, is_whole AND count(*) OVER (PARTITION BY sequence) > 1 AS repeats FROM windows),
judged AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS goes FROM counted)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM (SELECT doc, doc_id FROM split) LEFT JOIN judged USING (doc) GROUP BY doc, doc_id
"""

BENCHMARK_LEAKS = f"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, {_TERMS} AS terms FROM benchmark
    UNION ALL SELECT false, doc_id, {_TERMS} FROM documents
),
placed AS (SELECT is_item, id, unnest(terms) AS term, generate_subscripts(terms, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT is_item, id, string_agg(term, ' ') OVER ahead AS shingle FROM placed
    WINDOW ahead AS (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5
),
items AS (SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item)
SELECT id AS doc_id, item_id, count(*) / size AS containment
FROM shingles JOIN items USING (shingle) WHERE NOT is_item GROUP BY id, item_id, size HAVING containment >= 0.8
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
