"""DuckDB reference queries for the import jobs."""

_STATUS_COLUMN = "if(a.id IS NULL, 'rejected', 'inserted') AS status"

FORUM_IMPORT = f"""
WITH new_users AS (
    SELECT seq, row_number() OVER (ORDER BY seq) AS id, first_name FROM import_rows
    WHERE target = 'users' AND first_name IS NOT NULL AND last_name IS NOT NULL
),
with_user AS (
    SELECT *, (SELECT min(id) FROM new_users u WHERE u.first_name = r.first_name AND u.seq < r.seq)
              AS user_id
    FROM import_rows r
),
new_questions AS (
    SELECT seq, row_number() OVER (ORDER BY seq) AS id, title, user_id FROM with_user
    WHERE target = 'questions' AND user_id IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL
),
with_question AS (
    SELECT *, (SELECT min(id) FROM new_questions q WHERE q.title = r.title AND q.seq < r.seq)
              AS question_id
    FROM with_user r
),
new_children AS (
    SELECT *, row_number() OVER (PARTITION BY target ORDER BY seq) AS id FROM with_question
    WHERE user_id IS NOT NULL AND question_id IS NOT NULL
      AND (target IN ('question_follows', 'question_likes')
           OR target = 'replies' AND body IS NOT NULL)
),
accepted AS (
    SELECT seq, id, user_id, question_id,
           (SELECT min(p.id) FROM new_children p WHERE r.target = 'replies' AND p.target = 'replies'
            AND p.body = r.parent_body AND p.seq < r.seq) AS reply_id
    FROM new_children r
    UNION ALL SELECT seq, id, user_id, NULL, NULL FROM new_questions
    UNION ALL SELECT seq, id, NULL, NULL, NULL FROM new_users
)
SELECT seq, target, {_STATUS_COLUMN}, a.* EXCLUDE (seq)
FROM import_rows LEFT JOIN accepted a USING (seq)
WHERE target IN ('users', 'questions', 'question_follows', 'replies', 'question_likes')
"""

SCHOOL_SETUP = f"""
WITH new_departments AS (
    SELECT seq, row_number() OVER (ORDER BY seq) AS id, department_name AS name FROM import_rows
    WHERE target = 'departments' AND department_name IS NOT NULL
),
with_department AS (
    SELECT *, (SELECT min(id) FROM new_departments d
               WHERE d.name = r.department_name AND d.seq < r.seq) AS department_id
    FROM import_rows r WHERE target = 'professors'
),
accepted AS (
    SELECT seq, row_number() OVER (ORDER BY seq) AS id, NULL AS name,
           first_name, last_name, department_id
    FROM with_department
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND department_id IS NOT NULL
    UNION ALL SELECT *, NULL, NULL, NULL FROM new_departments
)
SELECT seq, target, {_STATUS_COLUMN}, a.* EXCLUDE (seq)
FROM import_rows LEFT JOIN accepted a USING (seq) WHERE target IN ('departments', 'professors')
"""


def _build_append_sql(target: str, required: str, *output_columns: str) -> str:
    """Import rows for one filled table. ``required`` lists the values that must not be null."""
    return f"""(
WITH resolved AS (
    SELECT *, (SELECT min(id) FROM users WHERE fname = r.first_name) AS user_id,
           (SELECT min(id) FROM questions q WHERE q.title = r.title) AS question_id,
           (SELECT min(id) FROM departments WHERE name = r.department_name) AS department_id
    FROM import_rows r WHERE target = '{target}'
),
accepted AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM {target}) + row_number() OVER (ORDER BY seq) AS id
    FROM resolved WHERE {" AND ".join(f"{name} IS NOT NULL" for name in required.split())}
)
SELECT {", ".join(["seq", "r.target", _STATUS_COLUMN, "a.id", *output_columns])}
FROM resolved r LEFT JOIN accepted a USING (seq)
)"""


BULK_INSERT = f"""
{_build_append_sql("users", "first_name last_name")}
UNION ALL
{_build_append_sql("departments", "department_name")}
"""

INSERT_WITH_LOOKUP = f"""
{_build_append_sql("questions", "title body user_id", "a.user_id AS parent_id")}
UNION ALL
{_build_append_sql("professors", "first_name last_name department_id", "a.department_id")}
"""

INSERT_LINKS = f"""
{_build_append_sql("question_follows", "question_id user_id", "a.question_id", "a.user_id")}
UNION ALL
{_build_append_sql("question_likes", "question_id user_id", "a.question_id", "a.user_id")}
"""

_PARENT_REPLY_ID_SQL = """coalesce(
    (SELECT min(p.id) FROM replies p WHERE p.body = a.parent_body),
    (SELECT min(p.id) FROM accepted p WHERE p.body = a.parent_body AND p.seq < a.seq)
) AS reply_id"""

INSERT_REPLIES = f"""
SELECT * EXCLUDE (target)
FROM {_build_append_sql("replies", "body question_id user_id", "a.question_id", _PARENT_REPLY_ID_SQL, "a.user_id")}
"""
