"""DuckDB reference queries for the ``maintenance`` jobs."""

from askmill.schema import FORUM_TABLES, STORED_TABLES

MERGE_REPOSTED_QUESTIONS = """
WITH grouped AS (
    SELECT id AS question_id, min(id) OVER same AS survivor FROM questions
    WINDOW same AS (PARTITION BY user_id, title, body) QUALIFY count(*) OVER same > 1),
attached AS (
    SELECT 'questions' AS table_name, id, id AS question_id, 0 AS owner FROM questions
    UNION ALL SELECT 'replies', id, question_id, id FROM replies
    UNION ALL SELECT 'question_follows', id, question_id, follower_id FROM question_follows
    UNION ALL SELECT 'question_likes', id, question_id, user_id FROM question_likes)
SELECT table_name, id,
       CASE WHEN id = min(id) OVER (PARTITION BY table_name, survivor, owner)
            THEN 'moved' ELSE 'removed' END AS action,
       question_id AS old_question_id, survivor AS new_question_id
FROM attached JOIN grouped USING (question_id)
QUALIFY action = 'removed' OR question_id <> survivor
"""


def _build_insert_export_sql(table_order: int, name: str) -> str:
    table = STORED_TABLES[name]
    values = " || ', ' || ".join(
        (
            f"coalesce({column}::VARCHAR, 'NULL')"
            if data_type == "bigint"
            else f"coalesce($$'$$ || replace({column}, $$'$$, $$''$$) || $$'$$, 'NULL')"
        )
        for column, data_type in table.types.items()
    )
    return f"""
    SELECT '{name}' AS table_name, id, '{"forum" if name in FORUM_TABLES else "school"}' AS script,
           {table_order} AS table_order,
           'INSERT INTO {name} ({", ".join(table.columns)}) VALUES (' || {values} || ');' AS line
    FROM {name}"""


EXPORT_SQL_SCRIPTS = f"""
SELECT table_name, id, script,
       row_number() OVER (PARTITION BY script ORDER BY table_order, id) AS position,
       line AS statement
FROM ({" UNION ALL ".join(_build_insert_export_sql(*args) for args in enumerate(STORED_TABLES))})
"""
