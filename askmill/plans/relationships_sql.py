"""DuckDB reference queries for the ``relationships`` jobs."""

USER_AUTHORED_QUESTIONS = """
SELECT s.id AS source_id, t.* FROM users s JOIN questions t ON t.user_id = s.id
"""

USER_AUTHORED_REPLIES = """
SELECT s.id AS source_id, t.* FROM users s JOIN replies t ON t.user_id = s.id
"""

USER_FOLLOWED_QUESTIONS = """
SELECT s.id AS source_id, t.* FROM users s
JOIN question_follows e ON e.follower_id = s.id JOIN questions t ON t.id = e.question_id
"""

USER_LIKED_QUESTIONS = """
SELECT s.id AS source_id, t.* FROM users s
JOIN question_likes e ON e.user_id = s.id JOIN questions t ON t.id = e.question_id
"""

QUESTION_AUTHOR = """
SELECT s.id AS source_id, t.* FROM questions s LEFT JOIN users t ON t.id = s.user_id
"""

QUESTION_REPLIES = """
SELECT s.id AS source_id, t.* FROM questions s JOIN replies t ON t.question_id = s.id
"""

QUESTION_FOLLOWERS = """
SELECT s.id AS source_id, t.* FROM questions s
JOIN question_follows e ON e.question_id = s.id JOIN users t ON t.id = e.follower_id
"""

QUESTION_LIKERS = """
SELECT s.id AS source_id, t.* FROM questions s
JOIN question_likes e ON e.question_id = s.id JOIN users t ON t.id = e.user_id
"""

REPLY_AUTHOR = """
SELECT s.id AS source_id, t.* FROM replies s LEFT JOIN users t ON t.id = s.user_id
"""

REPLY_QUESTION = """
SELECT s.id AS source_id, t.* FROM replies s LEFT JOIN questions t ON t.id = s.question_id
"""

REPLY_PARENT = """
SELECT s.id AS source_id, t.* FROM replies s LEFT JOIN replies t ON t.id = s.reply_id
"""

REPLY_CHILDREN = """
SELECT s.id AS source_id, t.* FROM replies s JOIN replies t ON t.reply_id = s.id
"""

DEPARTMENT_PROFESSORS = """
SELECT s.id AS source_id, t.* FROM departments s JOIN professors t ON t.department_id = s.id
"""
