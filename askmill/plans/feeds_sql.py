"""DuckDB reference queries for the feed jobs."""

from askmill.schema import BIGINT, STORED_TABLES

_COLUMN_TYPES = {
    column: dtype
    for table in STORED_TABLES.values()
    for column, dtype in table.types.items()
}


def _build_field_sql(column: str) -> str:
    targets = ", ".join(
        f"'{name}'" for name, table in STORED_TABLES.items() if column in table.types
    )
    value = f"json_extract_string(object, '$.{column}')"
    if _COLUMN_TYPES[column] == BIGINT:
        value = f"if(regexp_full_match({value}, '-?[0-9]+'), try_cast({value} AS BIGINT), NULL)"
    return f"CASE WHEN target IN ({targets}) THEN {value} END AS {column}"


_TARGETS_SQL = ", ".join(f"'{name}'" for name in STORED_TABLES)
_FIELDS_SQL = ",\n        ".join(_build_field_sql(column) for column in _COLUMN_TYPES)
_MISSING_VALUES_SQL = "\n    UNION ALL ".join(
    f"SELECT seq, '{column}' AS column_name, target FROM typed"
    f" WHERE readable AND target = '{name}' AND {column} IS NULL"
    for name, table in STORED_TABLES.items()
    for column in table.required
)

# Common table expressions: ``records`` is the feed with typed fields and a status, and ``gaps``
# lists its missing required values.
PARSED_FEED = f"""
objects AS (
    SELECT DISTINCT seq, sent_at, target,
           CASE WHEN json_valid(attributes) AND regexp_matches(attributes, '^\\s*[{{]')
                THEN attributes END AS object
    FROM raw_records
),
typed AS (
    SELECT seq, sent_at, target, object IS NOT NULL AS readable,
        {_FIELDS_SQL}
    FROM objects
),
gaps AS (
    {_MISSING_VALUES_SQL}
),
records AS (
    SELECT *, CASE WHEN target IS NULL OR target NOT IN ({_TARGETS_SQL}) THEN 'unknown_target'
                   WHEN NOT readable THEN 'unreadable'
                   WHEN seq IN (SELECT seq FROM gaps) THEN 'missing_value'
                   ELSE 'valid' END AS status
    FROM typed
)"""

STORED_IDS = " UNION ALL ".join(
    f"SELECT '{name}' AS target, id FROM {name}" for name in STORED_TABLES
)

CONFORM_RECORDS = f"""
WITH {PARSED_FEED}
SELECT * EXCLUDE (sent_at, readable, status) FROM records WHERE status <> 'unknown_target'
"""

_INGEST_CTES = f"""
{PARSED_FEED},
stored AS ({STORED_IDS}),
judged AS (
    SELECT seq, target, id, CASE
        WHEN status <> 'valid' THEN status
        WHEN EXISTS (SELECT 1 FROM stored s WHERE s.target = r.target AND s.id = r.id)
          OR EXISTS (SELECT 1 FROM records e WHERE e.status = 'valid'
                     AND e.target = r.target AND e.id = r.id AND e.seq < r.seq) THEN 'id_taken'
        ELSE 'inserted' END AS status
    FROM records r
),
largest AS (
    SELECT target, max(id) AS last_id
    FROM (SELECT * FROM stored UNION ALL SELECT target, id FROM judged WHERE status = 'inserted')
    GROUP BY target
),
new_ids AS (
    SELECT seq, target,
           coalesce(last_id, 0) + row_number() OVER (PARTITION BY target ORDER BY seq) AS new_id
    FROM judged LEFT JOIN largest USING (target) WHERE status = 'inserted' AND id IS NULL
)"""

ASSIGN_IDS = f"WITH {_INGEST_CTES} SELECT * FROM new_ids"

INGEST_RECORDS = f"""
WITH {_INGEST_CTES}
SELECT seq, j.target, status, CASE WHEN status = 'inserted' THEN coalesce(id, new_id) END AS id
FROM judged j LEFT JOIN new_ids USING (seq)
"""

LIKE_COUNTS_MERGE = f"""
WITH {PARSED_FEED},
candidates AS (SELECT * FROM records WHERE target = 'question_likes' AND status = 'valid'),
likes AS (
    SELECT question_id, false AS added FROM question_likes
    UNION ALL
    SELECT question_id, true FROM candidates c
    WHERE NOT EXISTS (SELECT 1 FROM question_likes s WHERE s.id = c.id)
      AND NOT EXISTS (SELECT 1 FROM candidates e WHERE e.id = c.id AND e.seq < c.seq)
)
SELECT question_id, count(*) AS num_likes, count(*) FILTER (added) AS added_likes,
       CASE WHEN bool_and(added) THEN 'inserted' WHEN bool_or(added) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM likes GROUP BY question_id
"""
