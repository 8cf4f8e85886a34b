"""DuckDB statements that state the exact results of some queries independently of their methods."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = _WORDS.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), products AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM products
QUALIFY rank <= 20
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id,
           if(len(w) = 1, w, list_distinct(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]))) AS s
    FROM (SELECT doc_id, {_LOWER_WORDS} AS w FROM documents)
), members AS (
    SELECT doc_id, len(s) AS size, unnest(s) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, len(s) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""

SUBSTRING_DEDUP_SQL = f"""
WITH words AS (
    SELECT doc_id, len(w) AS size, unnest(range(len(w))) AS place, unnest(w) AS word
    FROM (SELECT doc_id, {_WORDS} AS w FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
        AS passage
    FROM words
), starts AS (
    SELECT doc_id, place, word, place + 50 <= size AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
    FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
