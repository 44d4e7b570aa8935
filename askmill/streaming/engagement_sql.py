"""DuckDB SQL queries that compute the final results of the engagement streams."""

from askmill.plans.feeds_sql import PARSED_FEED

STREAM_QUESTION_NUM_LIKES = """
SELECT q.id AS question_id, count(l.id) AS num_likes, max(l.id) AS last_like_id
FROM questions q LEFT JOIN question_likes l ON l.question_id = q.id GROUP BY q.id
"""

STREAM_USER_KARMA = """
SELECT q.user_id, count(DISTINCT q.id) AS num_questions, count(l.id) AS num_likes,
       count(l.id)::DOUBLE / count(DISTINCT q.id) AS average_karma
FROM questions q LEFT JOIN question_likes l ON l.question_id = q.id GROUP BY q.user_id
"""

STREAM_MOST_FOLLOWED = """
SELECT row_number() OVER (ORDER BY count(*) DESC, q.id) AS position, q.id AS question_id, q.title,
       count(*) AS num_followers
FROM questions q JOIN question_follows f ON f.question_id = q.id
GROUP BY q.id, q.title QUALIFY position <= 10
"""

STREAM_DAILY_MOST_LIKED = f"""
WITH {PARSED_FEED},
counts AS (
    SELECT make_timestamp(epoch_us(sent_at))::DATE AS day, question_id, count(*) AS num_likes
    FROM records
    WHERE target = 'question_likes' AND status = 'valid' AND sent_at IS NOT NULL
      AND question_id IN (SELECT id FROM questions)
    GROUP BY ALL
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY num_likes DESC, question_id) AS position,
       question_id, num_likes
FROM counts QUALIFY position <= 10
"""
