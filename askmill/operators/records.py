"""Convert raw records to typed rows, dropping unknown fields and setting missing ones to null."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.functions.json_values import parse_json_object, parse_strict_bigint
from askmill.operators.constraints import is_complete
from askmill.schema import BIGINT, STORED_TABLES

VALID = "valid"
UNKNOWN_TARGET = "unknown_target"
UNREADABLE = "unreadable"
MISSING_VALUE = "missing_value"


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match a stored table's schema."""

    def conform_column(column: str, data_type: str) -> Column:
        value = F.col(column) if column in df.columns else F.lit(None)
        return _cast_text(value.cast("string"), data_type).alias(column)

    return df.select(
        *[conform_column(*field) for field in STORED_TABLES[table_name].types.items()]
    )


def parse_records(raw: DataFrame, targets: Iterable[str] = STORED_TABLES) -> DataFrame:
    """Parse each row's JSON ``attributes`` using the schema of its ``target`` table.

    Adds the columns of all ``targets`` (null if not in the row's own table) and a ``status``:
    ``unknown_target``, ``unreadable``, ``missing_value`` or ``valid``. Supports streaming input.
    """
    tables = {name: STORED_TABLES[name] for name in targets}
    types = {
        column: data_type
        for table in tables.values()
        for column, data_type in table.types.items()
    }

    def extract_field(column: str) -> Column:
        tables_with_column = [
            name for name, table in tables.items() if column in table.types
        ]
        return F.when(
            F.col("target").isin(tables_with_column),
            _cast_text(F.col("_json")[column], types[column]),
        )

    status = (
        F.when(
            F.col("target").isNull() | ~F.col("target").isin(list(tables)),
            UNKNOWN_TARGET,
        )
        .when(F.col("_json").isNull(), UNREADABLE)
        .when(is_complete(tables), VALID)
        .otherwise(MISSING_VALUE)
    )
    # The explode blocks predicate pushdown, which would reparse the JSON for each filter.
    parsed = F.explode(F.array(parse_json_object(F.col("attributes"), list(types))))
    return (
        raw.withColumn("_json", parsed)
        .withColumns({column: extract_field(column) for column in types})
        .withColumn("status", status)
        .drop("_json")
    )


def parse_valid_records(raw: DataFrame, target: str) -> DataFrame:
    """Parse the records for one table and return those that are well-formed and complete."""
    records = parse_records(raw.where(F.col("target") == target), [target])
    return records.where(F.col("status") == VALID)


def _cast_text(text: Column, data_type: str) -> Column:
    return parse_strict_bigint(text) if data_type == BIGINT else text
