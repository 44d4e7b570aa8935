"""DuckDB reference queries for the ``reports`` jobs."""

QUESTION_SUMMARY = """
SELECT q.id AS question_id, q.title, u.fname AS author_fname, u.lname AS author_lname,
       (SELECT count(*) FROM question_likes WHERE question_id = q.id) AS num_likes,
       (SELECT count(*) FROM question_follows WHERE question_id = q.id) AS num_followers,
       (SELECT count(*) FROM replies WHERE question_id = q.id) AS num_replies,
       (SELECT count(DISTINCT r.user_id) FROM replies r WHERE question_id = q.id) AS num_repliers,
       (SELECT max(r.id) FROM replies r WHERE question_id = q.id) AS last_reply_id
FROM questions q LEFT JOIN users u ON u.id = q.user_id
"""

USER_PROFILE = """
WITH profiles AS (
    SELECT u.id AS user_id, u.fname, u.lname,
           (SELECT count(*) FROM questions q WHERE q.user_id = u.id) AS num_questions,
           (SELECT count(*) FROM replies r WHERE r.user_id = u.id) AS num_replies,
           (SELECT count(*) FROM question_follows f JOIN questions q ON q.id = f.question_id
            WHERE f.follower_id = u.id) AS num_follows,
           (SELECT count(*) FROM question_likes l JOIN questions q ON q.id = l.question_id
            WHERE l.user_id = u.id) AS likes_given,
           (SELECT count(*) FROM question_likes l JOIN questions q ON q.id = l.question_id
            WHERE q.user_id = u.id) AS likes_received
    FROM users u
)
SELECT *, likes_received::DOUBLE / nullif(num_questions, 0) AS average_karma FROM profiles
"""

UNANSWERED_QUESTIONS = """
SELECT q.id AS question_id, q.title, q.user_id,
       (SELECT count(*) FROM replies r WHERE r.question_id = q.id) AS num_own_replies,
       (SELECT count(*) FROM question_follows f WHERE f.question_id = q.id) AS num_followers,
       (SELECT count(*) FROM question_likes l WHERE l.question_id = q.id) AS num_likes
FROM questions q
WHERE NOT EXISTS (SELECT 1 FROM replies r WHERE r.question_id = q.id AND r.user_id <> q.user_id)
"""

FOLLOWED_REPLY_FEED = """
SELECT f.follower_id AS user_id,
       row_number() OVER (PARTITION BY f.follower_id ORDER BY r.id DESC) AS position,
       r.id, r.question_id, r.user_id AS author_id
FROM (SELECT DISTINCT follower_id, question_id FROM question_follows) f
JOIN users u ON u.id = f.follower_id
JOIN questions q ON q.id = f.question_id
JOIN replies r ON r.question_id = q.id
QUALIFY position <= 10
"""

QUESTION_PAGES = """
WITH entries AS (
    SELECT r.question_id,
           (row_number() OVER (PARTITION BY r.question_id ORDER BY r.id) - 1) // 50 + 1 AS page,
           {'id': r.id, 'reply_id': r.reply_id, 'fname': u.fname, 'lname': u.lname, 'body': r.body}
               AS entry
    FROM replies r LEFT JOIN users u ON u.id = r.user_id
),
pages AS (
    SELECT question_id, page, list(entry ORDER BY entry.id) AS entries FROM entries GROUP BY ALL
)
SELECT q.id AS question_id, coalesce(p.page, 1) AS page,
       count(*) OVER (PARTITION BY q.id) AS num_pages, q.title, coalesce(p.entries, []) AS replies
FROM questions q LEFT JOIN pages p ON p.question_id = q.id
"""

DEPARTMENT_HEADCOUNTS = """
SELECT d.id AS department_id, d.name, count(p.id) AS num_professors
FROM departments d LEFT JOIN professors p ON p.department_id = d.id GROUP BY d.id, d.name
"""
