"""DuckDB reference queries for the ``threads`` jobs, using recursive CTEs from the roots down."""

_PATHS_CTE = """
paths AS (
    SELECT id, if(reply_id IS NULL, 'rooted', 'broken') AS status, [id] AS path FROM replies r
    WHERE NOT EXISTS (SELECT 1 FROM replies p WHERE p.id = r.reply_id)
    UNION ALL
    SELECT r.id, p.status, list_append(p.path, r.id)
    FROM replies r JOIN paths p ON p.id = r.reply_id
)"""

REPLY_THREAD_ROOTS = f"""
WITH RECURSIVE {_PATHS_CTE}
SELECT id, coalesce(status, 'cyclic') AS status, path[1] AS top_id, len(path) - 1 AS depth
FROM replies LEFT JOIN paths USING (id)
"""

REPLY_SUBTREE_SIZES = f"""
WITH RECURSIVE {_PATHS_CTE},
ancestors AS (
    SELECT unnest(path) AS id, len(path) - generate_subscripts(path, 1) AS distance FROM paths
)
SELECT id, count(*) FILTER (distance = 1) AS num_children, count(*) - 1 AS num_descendants,
       max(distance) AS height
FROM ancestors GROUP BY id
"""

REPLY_THREAD_ORDER = """
WITH RECURSIVE paths AS (
    SELECT id, question_id, [id] AS path FROM replies r
    WHERE NOT EXISTS
        (SELECT 1 FROM replies p WHERE p.id = r.reply_id AND p.question_id = r.question_id)
    UNION ALL
    SELECT r.id, r.question_id, list_append(p.path, r.id)
    FROM replies r JOIN paths p ON p.id = r.reply_id AND p.question_id = r.question_id
)
SELECT id, question_id, row_number() OVER (PARTITION BY question_id ORDER BY path) AS position,
       len(path) - 1 AS depth
FROM paths
"""
