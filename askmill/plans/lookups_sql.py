"""DuckDB reference queries for the lookup jobs."""

ANSWER_FINDER_CALLS = """
SELECT call_id, finder, CASE finder
    WHEN 'user_by_id' THEN (SELECT least(count(*), 1) FROM users WHERE id = c.user_id)
    WHEN 'question_by_id' THEN (SELECT least(count(*), 1) FROM questions WHERE id = c.question_id)
    WHEN 'reply_by_id' THEN (SELECT least(count(*), 1) FROM replies WHERE id = c.reply_id)
    WHEN 'follow_by_id' THEN
        (SELECT least(count(*), 1) FROM question_follows WHERE id = c.follow_id)
    WHEN 'like_by_id' THEN (SELECT least(count(*), 1) FROM question_likes WHERE id = c.like_id)
    WHEN 'user_by_name' THEN
        (SELECT least(count(*), 1) FROM users WHERE fname = c.fname AND lname = c.lname)
    WHEN 'question_by_title' THEN (SELECT least(count(*), 1) FROM questions WHERE title = c.title)
    WHEN 'questions_by_user' THEN (SELECT count(*) FROM questions WHERE user_id = c.user_id)
    WHEN 'replies_by_user' THEN (SELECT count(*) FROM replies WHERE user_id = c.user_id)
    WHEN 'replies_by_question' THEN (SELECT count(*) FROM replies WHERE question_id = c.question_id)
    WHEN 'num_likes_for_question' THEN
        (SELECT count(*) FROM question_likes WHERE question_id = c.question_id)
    WHEN 'followers_for_question' THEN
        (SELECT count(*) FROM question_follows e JOIN users u ON u.id = e.follower_id
         WHERE e.question_id = c.question_id)
    WHEN 'likers_for_question' THEN
        (SELECT count(*) FROM question_likes e JOIN users u ON u.id = e.user_id
         WHERE e.question_id = c.question_id)
    WHEN 'followed_questions_for_user' THEN
        (SELECT count(*) FROM question_follows e JOIN questions q ON q.id = e.question_id
         WHERE e.follower_id = c.user_id)
    WHEN 'liked_questions_for_user' THEN
        (SELECT count(*) FROM question_likes e JOIN questions q ON q.id = e.question_id
         WHERE e.user_id = c.user_id)
    END AS num_results
FROM (SELECT DISTINCT * FROM finder_calls) c
"""

FIRST_MATCH = """
SELECT 'users' AS table_name, min(id) AS id, fname, lname, NULL AS title, count(*) AS num_matches
FROM users GROUP BY fname, lname
UNION ALL
SELECT 'questions', min(id), NULL, NULL, title, count(*) FROM questions GROUP BY title
"""


def _build_first_record_sql(finder: str, table: str, join_condition: str) -> str:
    return f"""
SELECT c.call_id, t.* FROM finder_calls c JOIN {table} t ON {join_condition}
WHERE c.finder = '{finder}'
QUALIFY row_number() OVER (PARTITION BY c.call_id ORDER BY t.id) = 1
"""


USER_BY_ID = _build_first_record_sql("user_by_id", "users", "t.id = c.user_id")
USER_BY_NAME = _build_first_record_sql(
    "user_by_name", "users", "t.fname = c.fname AND t.lname = c.lname"
)
QUESTION_BY_ID = _build_first_record_sql(
    "question_by_id", "questions", "t.id = c.question_id"
)
QUESTION_BY_TITLE = _build_first_record_sql(
    "question_by_title", "questions", "t.title = c.title"
)
FOLLOW_BY_ID = _build_first_record_sql(
    "follow_by_id", "question_follows", "t.id = c.follow_id"
)
REPLY_BY_ID = _build_first_record_sql("reply_by_id", "replies", "t.id = c.reply_id")
LIKE_BY_ID = _build_first_record_sql("like_by_id", "question_likes", "t.id = c.like_id")

QUESTIONS_BY_USER = """
SELECT * FROM questions
WHERE user_id IN (SELECT user_id FROM finder_calls WHERE finder = 'questions_by_user')
"""

REPLIES_BY_USER = """
SELECT * FROM replies
WHERE user_id IN (SELECT user_id FROM finder_calls WHERE finder = 'replies_by_user')
"""

REPLIES_BY_QUESTION = """
SELECT * FROM replies
WHERE question_id IN (SELECT question_id FROM finder_calls WHERE finder = 'replies_by_question')
"""

FOLLOWERS_FOR_QUESTION = """
SELECT e.question_id, u.* FROM question_follows e JOIN users u ON u.id = e.follower_id
WHERE e.question_id IN
    (SELECT question_id FROM finder_calls WHERE finder = 'followers_for_question')
"""

FOLLOWED_QUESTIONS_FOR_USER = """
SELECT e.follower_id, q.* FROM question_follows e JOIN questions q ON q.id = e.question_id
WHERE e.follower_id IN
    (SELECT user_id FROM finder_calls WHERE finder = 'followed_questions_for_user')
"""

LIKERS_FOR_QUESTION = """
SELECT e.question_id, u.* FROM question_likes e JOIN users u ON u.id = e.user_id
WHERE e.question_id IN (SELECT question_id FROM finder_calls WHERE finder = 'likers_for_question')
"""

LIKED_QUESTIONS_FOR_USER = """
SELECT e.user_id AS liker_id, q.* FROM question_likes e JOIN questions q ON q.id = e.question_id
WHERE e.user_id IN (SELECT user_id FROM finder_calls WHERE finder = 'liked_questions_for_user')
"""

NUM_LIKES_FOR_QUESTION = """
SELECT DISTINCT call_id, question_id,
       (SELECT count(*) FROM question_likes WHERE question_id = c.question_id) AS num_likes
FROM finder_calls c WHERE finder = 'num_likes_for_question'
"""

SEARCH_QUESTIONS = r"""
WITH texts AS (
    SELECT id, regexp_extract_all(title || ' ' || body, '[\pL\pM\pN]+') AS words FROM questions),
uses AS (
    SELECT id, length, lower(word) AS term, count(*) AS f
    FROM (SELECT id, len(words) AS length, unnest(words) AS word FROM texts) GROUP BY ALL),
postings AS (SELECT *, count(*) OVER (PARTITION BY term) AS n FROM uses),
terms AS (
    SELECT DISTINCT call_id, lower(unnest(regexp_extract_all(title, '[\pL\pM\pN]+'))) AS term
    FROM finder_calls WHERE finder = 'question_by_title'),
asked AS (SELECT *, count(*) OVER (PARTITION BY call_id) AS needed FROM terms),
scores AS (
    SELECT call_id, id AS question_id,
           sum(ln(1 + ((SELECT count(*) FROM texts) - n + 0.5) / (n + 0.5)) * 2.2 * f
               / (f + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(words)) FROM texts)))) AS score
    FROM asked JOIN postings USING (term) GROUP BY call_id, id, needed HAVING count(*) = needed)
SELECT call_id,
       row_number() OVER (PARTITION BY call_id ORDER BY round(score, 6) DESC, question_id)
           AS position,
       question_id, score
FROM scores QUALIFY position <= 10
"""
