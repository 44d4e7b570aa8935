"""Output tables stored as Parquet folders, with atomic multi-table commits via a manifest file.

A commit writes new folders under ``<path>/<table>/`` and then publishes the manifest
``<path>/_commits/<number>.json``, which lists the folders of every table. Nothing is overwritten
or deleted, so a job that fails midway leaves the previous snapshot readable. Only one writer at a
time is supported.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Iterator, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askmill.operators.constraints import enforce_not_null
from askmill.operators.frames import empty_frame, latest_per_key, overlay, union_all
from askmill.operators.joins import lookup
from askmill.schema import AUDIT_TABLES, STORED_TABLES
from askmill.session import run_concurrently
from askmill.sources import files
from askmill.sources.dataset import Dataset
from askmill.sources.scratch import materialize, resolve_output_folder

# When a table exceeds this many folders, its newest folders are compacted into one.
MAX_FOLDERS = 16


class Warehouse:
    """The committed tables at ``path``. Reads of other tables fall back to ``base``."""

    def __init__(
        self, spark: SparkSession, path: str, base: Dataset | Warehouse | None = None
    ):
        self.spark = spark
        self.path = path
        self._base = Dataset(spark, path) if base is None else base
        self._commits = f"{path}/_commits"
        self._state = {"number": 0, "tables": {}, "batches": {}}
        if latest_commit := files.last_name(spark, self._commits, ".json"):
            self._state = json.loads(
                files.read_text(spark, f"{self._commits}/{latest_commit}")
            )

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    def __iter__(self) -> Iterator[str]:
        """Iterate over the committed table names in sorted order."""
        return iter(sorted(self._state["tables"]))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            return self._base[name]
        table = self._state["tables"][name]
        return self._read(table, table["folders"])

    def get(self, name: str, schema: str) -> DataFrame:
        """Return a committed table, or an empty DataFrame with ``schema`` if there is none yet."""
        return self[name] if name in self else empty_frame(self.spark, schema)

    def verify(self, name: str) -> None:
        """Raise unless the table is committed here or exists in the base with all its columns."""
        if name not in self:
            self._base.verify(name)

    def pending(
        self, requests: DataFrame, processed_table: str, key: str = "seq"
    ) -> DataFrame:
        """Return the ``requests`` not yet in ``processed_table``. Expects one row per ``key``."""
        if processed_table not in self:
            return requests
        # Keys increase over time, so this lower bound lets the scan skip most of a long history.
        min_key = requests.agg(F.min(key)).first()[0]
        processed_keys = (
            self[processed_table].select(key).where(F.col(key) >= F.lit(min_key))
        )
        return materialize(
            lookup(requests, processed_keys, key, "left_anti", spread_by=None)
        )

    def has_batch(self, stream_name: str, batch_id: int) -> bool:
        """Return whether this micro-batch of the stream has already been committed."""
        return batch_id <= self._state["batches"].get(stream_name, -1)

    def folders(self, name: str) -> list[str]:
        """Return a table's active folders, oldest first. Its other folders are unused."""
        return [
            self._location(folder) for folder in self._state["tables"][name]["folders"]
        ]

    def require_absent(self, names: Iterable[str]) -> None:
        """Raise if any of the tables exists at this location, committed or as plain Parquet."""
        dataset = Dataset(self.spark, self.path)
        for name in names:
            if name in self or files.exists(self.spark, dataset.location(name)):
                raise FileExistsError(f"table {name} already exists in {self.path}")

    def create_tables(self, names: Iterable[str]) -> None:
        """Create empty tables with their declared schemas. Raises if any already exists."""
        names = list(names)
        self.require_absent(names)
        self.reset_tables(names)

    def reset_tables(self, names: Iterable[str]) -> None:
        """Truncate the tables, creating any that do not exist."""
        self.restart(
            {name: empty_frame(self.spark, STORED_TABLES[name].ddl) for name in names}
        )

    def restart(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace tables and clear their audit records of applied requests in the same commit."""
        is_unaffected = F.col("target").isNull() | ~F.col("target").isin(list(tables))
        shared_audit_tables = [
            name
            for name, target in AUDIT_TABLES.items()
            if target is None and name in self
        ]
        self.commit(
            replace={
                name: self[name].where(is_unaffected) for name in shared_audit_tables
            }
            | dict(tables),
            drop=[name for name, target in AUDIT_TABLES.items() if target in tables],
        )

    def commit(
        self,
        *,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        upsert: Mapping[str, DataFrame] | None = None,
        export: Mapping[str, DataFrame] | None = None,
        drop: Collection[str] = (),
        keys: Mapping[str, list[str]] | None = None,
        batch: tuple[str, int] | None = None,
    ) -> None:
        """Commit changes to multiple tables atomically.

        ``upsert`` matches rows on a table's first column, or on the leading columns given in
        ``keys`` when the table was created. ``export`` replaces a table with JSON Lines, or with
        plain text if its only column is ``value``. The first append or upsert to a stored table
        copies its rows from the base; later ones write only the delta. ``batch`` is the stream
        name and micro-batch id that produced the changes.
        """

        def write_change(change: tuple[str, DataFrame, str]) -> tuple[str, dict]:
            name, df, mode = change
            return name, self._change(name, df, mode, (keys or {}).get(name, []))

        tables_by_mode = {
            "replace": replace,
            "append": append,
            "upsert": upsert,
            "export": export,
        }
        changes = [
            (*table, mode)
            for mode in tables_by_mode
            for table in (tables_by_mode[mode] or {}).items()
        ]
        written_tables = run_concurrently(self.spark, write_change, changes)
        retained_tables = {
            name: table
            for name, table in self._state["tables"].items()
            if name not in drop
        }
        state = {
            "number": self._state["number"] + 1,
            "tables": retained_tables | dict(written_tables),
            "batches": self._state["batches"] | dict([batch] if batch else []),
        }
        manifest = json.dumps(state, indent=1)
        files.publish_text(
            self.spark, self._commits, f"{state['number']:012d}.json", manifest
        )
        self._state = state

    def compact(self, name: str) -> None:
        """Rewrite a table as a single folder sorted by key, enabling data skipping on lookups."""
        table = self._state["tables"][name]
        key = table["key"]
        mode = "export" if table["format"] == "json" else "replace"
        sorted_df = self[name].repartitionByRange(*key).sortWithinPartitions(*key)
        self.commit(**{mode: {name: sorted_df}}, keys={name: key})

    def _change(self, name: str, df: DataFrame, mode: str, key: list[str]) -> dict:
        """Write one table's changes and return its manifest entry.

        Rows in a folder marked ``overlays`` supersede older rows with the same key.
        """
        is_incremental = mode in ("append", "upsert")
        overlays = mode == "upsert"
        if is_incremental and name in STORED_TABLES:
            df = enforce_not_null(df, name).to(
                StructType.fromDDL(STORED_TABLES[name].ddl)
            )
            if name not in self:
                df = (
                    overlay(self[name], df, ["id"])
                    if overlays
                    else self[name].union(df)
                )
        if is_incremental and name in self:
            table = self._state["tables"][name]
            new_folder = self._write(
                name, table, df.to(StructType.fromDDL(table["schema"])), overlays
            )
            return table | {
                "folders": self._fold(name, table, [*table["folders"], new_folder])
            }
        export_format = "text" if df.columns == ["value"] else "json"
        table = {
            "format": export_format if mode == "export" else "parquet",
            "schema": ", ".join(
                f"{column} {column_type}" for column, column_type in df.dtypes
            ),
            "key": key or df.columns[:1],
        }
        return table | {"folders": [self._write(name, table, df, overlays=False)]}

    def _fold(self, name: str, table: dict, folders: list[dict]) -> list[dict]:
        """Compact the newest folders into one when there are more than ``MAX_FOLDERS``.

        Compaction starts at the oldest folder that is no larger than all newer ones combined. If
        there is none, only the last two folders are merged.
        """
        if len(folders) <= MAX_FOLDERS:
            return folders
        sizes = [
            files.get_size_in_bytes(self.spark, self._location(folder))
            for folder in folders
        ]
        candidate_starts = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        start = next(candidate_starts, len(folders) - 2)
        overlays = start > 0 and any(folder["overlays"] for folder in folders[start:])
        compacted = self._write(
            name, table, self._read(table, folders[start:]), overlays
        )
        return [*folders[:start], compacted]

    def _write(self, name: str, table: dict, df: DataFrame, overlays: bool) -> dict:
        commit_number = self._state["number"] + 1
        folder = {
            "path": f"{name}/{commit_number:06d}-{uuid4().hex[:12]}",
            "overlays": overlays,
        }
        df.write.save(self._location(folder), table["format"], ignoreNullFields=False)
        return folder

    def _read(self, table: dict, folders: list[dict]) -> DataFrame:
        def read_folders(*selected_folders: dict) -> DataFrame:
            paths = [self._location(folder) for folder in selected_folders]
            return self.spark.read.load(
                paths, table["format"], table["schema"], mode="FAILFAST"
            )

        df = read_folders(*[folder for folder in folders if not folder["overlays"]])
        upserts = [
            read_folders(folder).withColumn("_order", F.lit(order))
            for order, folder in enumerate(folders)
            if folder["overlays"]
        ]
        if not upserts:
            return df
        key = table["key"]
        return overlay(
            df, latest_per_key(union_all(upserts), key, "_order").drop("_order"), key
        )

    def _location(self, folder: dict) -> str:
        return f"{self.path}/{folder['path']}"


def open_tables(spark: SparkSession, path: str) -> Warehouse:
    """Open the tables at ``path``, whether plain Parquet inputs or the output of earlier jobs."""
    return Warehouse(spark, path)


def open_output(
    spark: SparkSession, data_dir: str, output_dir: str | None, reads: Iterable[str]
) -> Warehouse:
    """Open a job's output warehouse, using the tables in ``data_dir`` as its base.

    The input tables in ``reads`` are validated first, so the job fails before writing anything.
    """
    warehouse = Warehouse(
        spark, resolve_output_folder(spark, output_dir), open_tables(spark, data_dir)
    )
    for name in reads:
        warehouse.verify(name)
    return warehouse
