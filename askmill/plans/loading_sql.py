"""DuckDB reference queries for the loading jobs."""

from collections.abc import Mapping

from askmill.schema import FORUM_TABLES, SCHOOL_TABLES, STRING, Table


def _build_column_profile_sql(tables: Mapping[str, Table]) -> str:
    return "\nUNION ALL\n".join(
        f"""
SELECT '{name}' AS table_name, '{column}' AS column_name, {position} AS position,
       '{dtype}' AS data_type, count(*) AS num_rows,
       count(*) FILTER ({column} IS NULL) AS num_nulls,
       {f"max(length({column}))" if dtype == STRING else "NULL"}::BIGINT AS max_length
FROM {name}"""
        for name, table in tables.items()
        for position, (column, dtype) in enumerate(table.types.items(), start=1)
    )


LOAD_FORUM = _build_column_profile_sql(FORUM_TABLES)

LOAD_SCHOOL = _build_column_profile_sql(SCHOOL_TABLES)

DEPARTMENTS_ALL = "SELECT id, name FROM departments"

CREATE_TABLES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS num_rows FROM {name}"
    for name in SCHOOL_TABLES
)

RESET_TABLES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_before FROM {name}"
    for name in FORUM_TABLES
)
