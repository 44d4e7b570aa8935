"""Brute-force DuckDB reference queries for the corpus jobs that have an exact expected result."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT n, unnest(list_transform(
        range(1, greatest(len(w) - 1, 2)), lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2])
    )) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (
    SELECT n, doc_id, count(shingle) AS size FROM words LEFT JOIN shingles USING (n) GROUP BY ALL),
common AS (
    SELECT a.n AS a, b.n AS b, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.n <> b.n GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.n = a JOIN sizes y ON y.n = b
    WHERE 100 * shared >= 90 * (x.size + y.size - shared)),
reach(n, other) AS (
    SELECT n, n FROM words UNION SELECT n, b FROM reach JOIN links ON a = other)
SELECT own.doc_id, own.size AS n_shingles, min(far.doc_id) AS component_id,
       count(*) AS component_size
FROM reach JOIN sizes own USING (n) JOIN sizes far ON far.n = other
GROUP BY own.n, own.doc_id, own.size
"""

BENCHMARK_LEAKS = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    UNION ALL SELECT false, doc_id, text FROM documents),
words AS MATERIALIZED (
    SELECT row_number() OVER () AS n, is_item, id,
           regexp_extract_all(
               regexp_replace(replace(lower(text), 'ß', 'ss'),
                              '[^\pL\pM\pN\x20\x09-\x0D]', '', 'g'),
               '[^\x20\x09-\x0D]+') AS w
    FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT n, is_item, id, unnest(list_transform(
        range(1, greatest(len(w) - 3, 2)),
        lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4])
    )) AS shingle
    FROM words WHERE len(w) > 0),
items AS (SELECT *, count(*) OVER (PARTITION BY n) AS size FROM shingles WHERE is_item)
SELECT d.id AS doc_id, i.id AS item_id, count(*) / i.size AS containment
FROM shingles d JOIN items i USING (shingle) WHERE NOT d.is_item
GROUP BY d.n, d.id, i.n, i.id, i.size HAVING 10 * count(*) >= 8 * i.size
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0) q
    JOIN vectors c ON c.vec_id <> q.vec_id)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""
