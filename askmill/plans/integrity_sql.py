"""DuckDB reference queries for the integrity jobs."""

from askmill.plans.feeds_sql import PARSED_FEED, STORED_IDS
from askmill.schema import FOREIGN_KEYS, SHORT_TEXT_COLUMNS

_FOREIGN_KEY_REFS_SQL = "\n    UNION ALL ".join(
    f"SELECT '{key.table}' AS table_name, '{key.column}' AS column_name, id,"
    f" '{key.parent}' AS parent_table, {key.column} AS parent_id FROM {key.table}"
    for key in FOREIGN_KEYS
)

CHECK_NOT_NULL = f"WITH {PARSED_FEED} SELECT * FROM gaps"

CHECK_PRIMARY_KEY = f"""
WITH {PARSED_FEED},
pool AS (SELECT target, id, seq FROM records UNION ALL SELECT *, NULL FROM ({STORED_IDS}))
SELECT target AS table_name, id, count(*) - count(seq) AS num_stored, count(seq) AS num_incoming,
       min(seq) AS first_seq
FROM pool WHERE id IS NOT NULL GROUP BY target, id HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS = f"""
SELECT table_name, column_name, p.id, parent_table, parent_id AS missing_id
FROM ({_FOREIGN_KEY_REFS_SQL}) p
ANTI JOIN ({STORED_IDS}) s ON s.target = p.parent_table AND s.id = p.parent_id
WHERE parent_id IS NOT NULL
"""

CHECK_REFERENCED_PARENTS = f"""
SELECT parent_table, s.id, count(*) AS num_references
FROM ({_FOREIGN_KEY_REFS_SQL}) p
JOIN ({STORED_IDS}) s ON s.target = p.parent_table AND s.id = p.parent_id
GROUP BY parent_table, s.id
"""

CHECK_UNSAVED = (
    "SELECT DISTINCT seq, target, id FROM school_creates WHERE id IS NOT NULL"
)

CHECK_TEXT_LENGTHS = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, id, length({column}) AS length"
    f" FROM {table} WHERE length({column}) > 255"
    for table, columns in SHORT_TEXT_COLUMNS.items()
    for column in columns
)

CHECK_REPLY_QUESTIONS = """
SELECT c.id, c.question_id, c.reply_id, p.question_id AS parent_question_id
FROM replies c JOIN replies p ON p.id = c.reply_id WHERE p.question_id <> c.question_id
"""

CHECK_IMPORT_NAMES = """
WITH matches AS (
    SELECT seq, 'users' AS parent_table, id FROM import_rows JOIN users ON fname = first_name
    WHERE target IN ('questions', 'question_follows', 'replies', 'question_likes')
    UNION ALL
    SELECT seq, 'questions', id FROM import_rows JOIN questions USING (title)
    WHERE target IN ('question_follows', 'replies', 'question_likes')
    UNION ALL
    SELECT seq, 'replies', id FROM import_rows JOIN replies p ON p.body = parent_body
    WHERE target = 'replies'
    UNION ALL
    SELECT seq, 'departments', id FROM import_rows JOIN departments ON name = department_name
    WHERE target = 'professors'
)
SELECT seq, parent_table, min(id) AS chosen_id, count(*) AS num_matches
FROM matches GROUP BY seq, parent_table HAVING count(*) > 1
"""

PRUNE_ORPHANS = f"""
WITH RECURSIVE pointers AS ({_FOREIGN_KEY_REFS_SQL}),
removed AS (
    SELECT table_name, id, true AS direct FROM ({CHECK_FOREIGN_KEYS})
    UNION
    SELECT p.table_name, p.id, false
    FROM pointers p JOIN removed r ON r.table_name = p.parent_table AND r.id = p.parent_id
)
SELECT table_name, id, bool_or(direct) AS direct FROM removed GROUP BY table_name, id
"""
