"""DuckDB reference queries for the ``network`` jobs."""

_ANSWERS_CTE = """
answers AS (
    SELECT r.user_id AS from_user_id, p.user_id AS to_user_id
    FROM replies r JOIN replies p ON p.id = r.reply_id
    UNION ALL
    SELECT r.user_id, q.user_id
    FROM replies r JOIN questions q ON q.id = r.question_id WHERE r.reply_id IS NULL
)"""

REPLY_INTERACTIONS = f"""
WITH {_ANSWERS_CTE},
pairs AS (
    SELECT *, count(*) AS num_replies FROM answers WHERE from_user_id <> to_user_id GROUP BY ALL
)
SELECT a.*, coalesce(b.num_replies, 0) AS num_replies_back
FROM pairs a LEFT JOIN pairs b ON b.from_user_id = a.to_user_id AND b.to_user_id = a.from_user_id
"""

USER_REPLY_GROUPS = f"""
WITH RECURSIVE {_ANSWERS_CTE},
links AS (
    SELECT DISTINCT unnest([from_user_id, to_user_id]) AS a, unnest([to_user_id, from_user_id]) AS b
    FROM answers
    WHERE from_user_id IN (SELECT id FROM users) AND to_user_id IN (SELECT id FROM users)
),
lowest(user_id, group_id) USING KEY (user_id) AS (
    SELECT id, id FROM users
    UNION ALL
    SELECT links.b, min(changed.group_id)
    FROM lowest changed JOIN links ON links.a = changed.user_id
    JOIN recurring.lowest known ON known.user_id = links.b
    WHERE changed.group_id < known.group_id GROUP BY links.b
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM lowest
"""

USER_INFLUENCE = """
WITH RECURSIVE links AS (
    SELECT l.user_id AS giver, q.user_id AS author, count(*) OVER (PARTITION BY l.user_id) AS given
    FROM question_likes l JOIN questions q ON q.id = l.question_id
    WHERE l.user_id <> q.user_id
      AND l.user_id IN (SELECT id FROM users) AND q.user_id IN (SELECT id FROM users)
),
scores AS (
    SELECT 0 AS step, id, count(*) OVER () AS n, 1::DOUBLE / count(*) OVER () AS score FROM users
    UNION ALL
    SELECT step + 1, id, n, 0.15::DOUBLE / n + 0.85::DOUBLE * (coalesce(inflow, 0) + (
        SELECT coalesce(sum(score), 0) FROM scores WHERE id NOT IN (SELECT giver FROM links)) / n)
    FROM scores LEFT JOIN (
        SELECT author, sum(score / given) AS inflow FROM links JOIN scores ON id = giver
        GROUP BY author
    ) ON author = id
    WHERE step < 20
)
SELECT id AS user_id, score AS influence FROM scores WHERE step = 20
"""

RELATED_QUESTIONS = """
WITH likers AS (
    SELECT *, count(*) OVER (PARTITION BY question_id) AS size
    FROM (SELECT DISTINCT question_id, user_id FROM question_likes
          WHERE question_id IN (SELECT id FROM questions) AND user_id IN (SELECT id FROM users))
),
pairs AS (
    SELECT a.question_id, b.question_id AS related_id, count(*) AS shared_likers,
           count(*)::DOUBLE / (a.size + b.size - count(*)) AS similarity
    FROM likers a JOIN likers b ON a.user_id = b.user_id AND a.question_id <> b.question_id
    GROUP BY a.question_id, b.question_id, a.size, b.size
)
SELECT question_id, row_number() OVER best AS position, related_id, shared_likers, similarity
FROM pairs WINDOW best AS (PARTITION BY question_id ORDER BY similarity DESC, related_id)
QUALIFY position <= 5
"""
