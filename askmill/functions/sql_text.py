"""Generate SQL CREATE TABLE and INSERT statements for the stored tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from askmill.schema import (
    BIGINT,
    MAX_SHORT_TEXT_LENGTH,
    SHORT_TEXT_COLUMNS,
    STORED_TABLES,
    get_foreign_keys,
)


def build_create_statement(name: str) -> str:
    """Build the table's DDL with column types and primary key, NOT NULL and foreign key constraints."""
    table = STORED_TABLES[name]
    definitions = ["id INTEGER PRIMARY KEY"]
    for column in table.values:
        text_type = (
            f"VARCHAR({MAX_SHORT_TEXT_LENGTH})"
            if column in SHORT_TEXT_COLUMNS.get(name, ())
            else "TEXT"
        )
        sql_type = "INTEGER" if table.types[column] == BIGINT else text_type
        definitions.append(
            f"{column} {sql_type}{' NOT NULL' if column in table.required else ''}"
        )
    for foreign_key in get_foreign_keys(name):
        definitions.append(
            f"FOREIGN KEY ({foreign_key.column}) REFERENCES {foreign_key.parent}(id)"
        )
    return f"CREATE TABLE {name} ({', '.join(definitions)});"


def build_insert_statement(name: str) -> Column:
    """Build a column expression that renders each row of the table as an INSERT statement."""
    table = STORED_TABLES[name]
    values = F.concat_ws(
        ", ", *[_to_sql_literal(*column_spec) for column_spec in table.types.items()]
    )
    prefix = f"INSERT INTO {name} ({', '.join(table.columns)}) VALUES ("
    return F.concat(F.lit(prefix), values, F.lit(");"))


def _to_sql_literal(column: str, data_type: str) -> Column:
    quote = F.lit("'")
    literal = F.col(column).cast("string")
    if data_type != BIGINT:
        literal = F.concat(quote, F.replace(literal, quote, F.lit("''")), quote)
    return F.coalesce(literal, F.lit("NULL"))
