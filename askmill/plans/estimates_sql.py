"""DuckDB reference query for ``approx_most_liked``, the only estimate job with exact results."""

APPROX_MOST_LIKED = """
SELECT question_id, count(*) AS est_likes, (SELECT count(*) FROM question_likes) AS total_likes
FROM question_likes GROUP BY question_id
HAVING count(*) * 1000 >= (SELECT count(*) FROM question_likes)
"""
