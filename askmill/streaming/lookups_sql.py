"""DuckDB SQL queries that compute the final results of the lookup streams."""

STREAM_REPLY_PARENTS = """
SELECT c.id, c.question_id, c.user_id, p.id AS parent_id, p.user_id AS parent_user_id
FROM replies c JOIN replies p ON p.id = c.reply_id
"""

STREAM_QUESTION_LOOKUPS = """
SELECT date_trunc('hour', make_timestamp(epoch_us(called_at))) AS hour_start, finder,
       count(*) AS num_calls,
       count(*) FILTER (if(finder = 'question_by_id', question_id IN (SELECT id FROM questions),
                           title IN (SELECT title FROM questions))) AS num_found
FROM (SELECT DISTINCT * FROM finder_calls)
WHERE called_at IS NOT NULL AND finder IN ('question_by_id', 'question_by_title')
GROUP BY hour_start, finder
"""
