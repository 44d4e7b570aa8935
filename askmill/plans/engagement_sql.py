"""Equivalent DuckDB SQL queries for the engagement jobs."""

QUESTION_NUM_LIKES = """
SELECT q.id AS question_id, count(l.id) AS num_likes
FROM questions q LEFT JOIN question_likes l ON l.question_id = q.id GROUP BY q.id
"""

USER_AVERAGE_KARMA = """
SELECT u.id AS user_id, count(l.id)::DOUBLE / nullif(count(DISTINCT q.id), 0) AS average_karma
FROM users u
LEFT JOIN questions q ON q.user_id = u.id LEFT JOIN question_likes l ON l.question_id = q.id
GROUP BY u.id
"""

MOST_FOLLOWED_QUESTIONS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, q.id) AS position, q.*, count(*) AS num_followers
FROM questions q JOIN question_follows f ON f.question_id = q.id
GROUP BY q.id, q.title, q.body, q.user_id QUALIFY position <= 10
"""

MOST_LIKED_QUESTIONS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, q.id) AS position, q.*, count(*) AS num_likes
FROM questions q JOIN question_likes l ON l.question_id = q.id
GROUP BY q.id, q.title, q.body, q.user_id QUALIFY position <= 10
"""

QUESTION_LIKE_RANKING = """
SELECT q.id AS question_id, count(*) AS num_likes,
       row_number() OVER (ORDER BY count(*) DESC, q.id) AS position
FROM questions q JOIN question_likes l ON l.question_id = q.id GROUP BY q.id
"""

TOP_QUESTIONS_PER_AUTHOR = """
SELECT u.id AS user_id,
       row_number() OVER (PARTITION BY u.id ORDER BY count(*) DESC, q.id) AS position,
       q.id AS question_id, q.title, count(*) AS num_likes
FROM users u JOIN questions q ON q.user_id = u.id JOIN question_likes l ON l.question_id = q.id
GROUP BY u.id, q.id, q.title QUALIFY position <= 3
"""

KARMA_LEADERBOARD = """
WITH authors AS (
    SELECT u.id AS user_id, u.fname, u.lname, count(DISTINCT q.id) AS num_questions,
           count(l.id) AS num_likes, count(l.id)::DOUBLE / count(DISTINCT q.id) AS average_karma
    FROM users u
    JOIN questions q ON q.user_id = u.id LEFT JOIN question_likes l ON l.question_id = q.id
    GROUP BY u.id, u.fname, u.lname
)
SELECT row_number() OVER (ORDER BY average_karma DESC, user_id) AS position, *
FROM authors QUALIFY position <= 100
"""

FOLLOW_LIKE_OVERLAP = """
WITH f AS (SELECT DISTINCT question_id, follower_id AS user_id FROM question_follows),
l AS (SELECT DISTINCT question_id, user_id FROM question_likes),
counts AS (
    SELECT q.id AS question_id,
           (SELECT count(*) FROM f WHERE question_id = q.id) AS distinct_followers,
           (SELECT count(*) FROM l WHERE question_id = q.id) AS distinct_likers,
           (SELECT count(*) FROM f NATURAL JOIN l WHERE question_id = q.id) AS num_both
    FROM questions q
)
SELECT *, num_both::DOUBLE / nullif(distinct_followers, 0) AS like_rate FROM counts
"""

REPEATED_EDGES = """
SELECT 'question_likes' AS table_name, question_id, user_id,
       count(*) AS num_rows, min(id) AS first_id, max(id) AS last_id
FROM question_likes GROUP BY question_id, user_id HAVING count(*) > 1
UNION ALL
SELECT 'question_follows', question_id, follower_id, count(*), min(id), max(id)
FROM question_follows GROUP BY question_id, follower_id HAVING count(*) > 1
"""

KARMA_AUDIT = """
WITH per_question AS (
    SELECT q.user_id, count(l.id) AS likes,
           count(DISTINCT u.id) FILTER (u.id <> q.user_id) AS earned
    FROM questions q
    LEFT JOIN question_likes l ON l.question_id = q.id LEFT JOIN users u ON u.id = l.user_id
    GROUP BY q.id, q.user_id
)
SELECT user_id, count(*) AS num_questions, sum(likes)::BIGINT AS num_likes,
       avg(likes) AS average_karma, sum(earned)::BIGINT AS earned_likes, avg(earned) AS earned_karma
FROM per_question GROUP BY user_id
"""

DUPLICATE_QUESTIONS = """
SELECT id AS question_id, min(id) OVER same AS original_id, count(*) OVER same AS num_postings
FROM questions WINDOW same AS (PARTITION BY title, body) QUALIFY question_id <> original_id
"""
