"""A folder of input tables, each a Parquet file or folder named ``NAME.parquet``."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from askmill.schema import TABLES
from askmill.sources import files


class Tables(Protocol):
    """A source of DataFrames keyed by table name, such as a dataset, warehouse or dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class SchemaError(ValueError):
    """Raised when a table is missing a declared column."""


@dataclass(frozen=True)
class Dataset:
    """Reads tables using their declared schemas, without schema inference."""

    spark: SparkSession
    path: str
    _verified: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table, raising if it does not exist or is missing a declared column.

        Spark would otherwise silently fill missing columns with nulls.
        """
        df = self.spark.read.schema(TABLES[name].ddl).parquet(self.location(name))
        if (
            name not in self._verified
            and (file_columns := files.read_parquet_column_names(df)) is not None
        ):
            missing = ", ".join(
                column for column in TABLES[name].columns if column not in file_columns
            )
            if missing:
                raise SchemaError(f"{self.location(name)} lacks the columns {missing}")
            self._verified.add(name)
        return df

    def verify(self, name: str) -> None:
        """Fail fast if the table does not exist or is missing a declared column."""
        self[name]

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of arriving files. Its folder may initially be empty."""
        self.verify(name)
        reader = self.spark.readStream.schema(TABLES[name].ddl)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # A literal stream path must be a folder, but a glob can also match a single file.
        return reader.parquet(self.location(f"{{{name}}}"))
