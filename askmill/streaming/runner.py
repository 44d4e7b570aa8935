"""Write a stream to a warehouse with exactly-once micro-batch commits."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from askmill.sources import files
from askmill.sources.scratch import materialize, scratch_scope
from askmill.sources.warehouse import Warehouse

# State never expires, so store it on disk instead of the heap. Session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The keyword arguments of ``Warehouse.commit``.
Changes = dict[str, Mapping]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a file stream.

    By default the stream processes all available files and stops. ``files_per_batch`` splits a
    backlog into micro-batches. With an ``interval`` such as ``"1 minute"``, it runs until stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def run(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], Changes],
    pace: TriggerConfig,
    once_per: str | None = None,
) -> None:
    """Commit the changes returned by ``process_batch`` for every micro-batch.

    Spark can replay the last micro-batch after a restart. The batch id is recorded in the commit,
    so a replayed batch is detected and skipped.

    If rows may be redelivered, set ``once_per`` to the deduplication key so that ``process_batch``
    sees each key once. Processed keys are written to ``seen/NAME`` in the same commit as their
    changes. A streaming ``dropDuplicates`` would send all copies of a row to one task, whereas this
    approach deduplicates them before the shuffle.
    """
    seen_table = f"seen/{name}"
    checkpoint = f"{warehouse.path}/_checkpoints/{name}"
    if warehouse.has_batch(name, 0) and not files.exists(warehouse.spark, checkpoint):
        raise FileNotFoundError(
            f"{checkpoint} is gone, so new rows cannot be told from old ones"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            # Read every batch exactly once, even on replay: reading advances the stream's state.
            input_df = materialize(
                batch_df.distinct() if once_per else batch_df, warehouse.spark
            )
            if warehouse.has_batch(name, batch_id):
                return
            new_df = (
                warehouse.pending(input_df, seen_table, once_per)
                if once_per
                else input_df
            )
            changes = process_batch(new_df)
            if once_per:
                changes["append"] = {
                    **changes.get("append", {}),
                    seen_table: new_df.select(once_per),
                }
            warehouse.commit(**changes, batch=(name, batch_id))

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    with _use_default_settings(stream_df.sparkSession, STATE_STORE_SETTINGS):
        query = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .foreachBatch(commit_batch)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings, which a stream copies at startup."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
