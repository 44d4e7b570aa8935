"""Distributed BPE encoding by tree concatenation, and decoding.

A long text is split recursively at its midpoint, ignoring token boundaries, into short leaves that
are distributed across the cluster and encoded in parallel. ``ByteBpe.join`` then merges adjacent
leaves bottom-up, producing exactly the same token ids as encoding the whole text at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.llm.arrays import RaggedArray
from askmill.llm.batches import apply_to_groups, share, iter_text_chunks, sanitize_text
from askmill.llm.byte_bpe import ByteBpe
from askmill.llm.rows import document_key

_LEAF_SCHEMA = "doc_id bigint, key binary, leaf bigint"


def encode(
    docs: DataFrame, bpe: ByteBpe, leaf_chars: int = 1 << 15, decode_again: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` per row. Only texts over ``leaf_chars`` are shuffled.

    ``decode_again`` also decodes the ids on the same worker and adds the text as ``decoded``.

    A null text is treated as empty and yields no tokens. Duplicate rows and null document ids are
    preserved, and other columns are ignored.
    """
    tasks = _EncodingTasks(share(docs.sparkSession, bpe), decode_again)
    leaf_tasks = replace(tasks, decode_again=False)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    is_long = (F.octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)
    short_docs = texts.where(~is_long).mapInArrow(
        tasks.encode, f"doc_id bigint, {tasks.columns}"
    )
    leaves = (
        texts.where(is_long)
        .select("doc_id", document_key(), "text")
        .mapInArrow(
            partial(_split_into_leaves, leaf_chars), f"{_LEAF_SCHEMA}, text string"
        )
        # This shuffle spreads the leaves across partitions and collapses duplicates into a count.
        .groupBy("doc_id", "key", "leaf", "text")
        .count()
        .mapInArrow(
            leaf_tasks.encode, f"{_LEAF_SCHEMA}, count bigint, {leaf_tasks.columns}"
        )
        .groupBy("key")
    )
    merged = apply_to_groups(
        leaves, tasks.join, f"doc_id bigint, count bigint, {tasks.columns}"
    )
    long_docs = merged.withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
    return short_docs.unionByName(long_docs.select(*short_docs.columns))


def decoded(
    spark: SparkSession, bpe: ByteBpe, token_ids: Column | str = "token_ids"
) -> Column:
    """Decode token ids to text, including special tokens. Null lists and ids decode as empty."""
    broadcast_bpe = share(spark, bpe)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(broadcast_bpe.value, RaggedArray.from_arrow(id_lists))

    return decode(token_ids)


def round_trip(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Return the output of ``encode`` with ``n_tokens`` and hashes of the ids and decoded text.

    ``ids_sha256`` hashes the comma-separated decimal ids. ``decoded_sha256`` equals the SHA-256
    of the original text if the encoding is lossless.
    """
    ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encode(docs, bpe, decode_again=True).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


@dataclass(frozen=True)
class _EncodingTasks:
    """Executor-side functions that encode texts or leaves and merge the leaves of one text."""

    bpe: Broadcast[ByteBpe]
    decode_again: bool

    @property
    def columns(self) -> str:
        return "token_ids array<int>" + (
            ", decoded string" if self.decode_again else ""
        )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            ids = [self.bpe.value.encode(text) for text in batch["text"].to_pylist()]
            yield self._add(batch.drop_columns("text"), ids)

    def join(self, leaves: pa.Table) -> pa.Table:
        leaf_token_ids = RaggedArray.from_arrow(leaves.sort_by("leaf")["token_ids"])
        ids = self.bpe.value.concatenate(list(leaf_token_ids))
        return self._add(leaves.select(["doc_id", "count"])[:1], [ids])

    def _add[Rows: (pa.Table, pa.RecordBatch)](
        self, rows: Rows, ids: list[np.ndarray]
    ) -> Rows:
        rows = rows.append_column("token_ids", pa.array(ids, pa.list_(pa.int32())))
        if self.decode_again:
            rows = rows.append_column("decoded", _decode(self.bpe.value, ids))
        return rows


def _decode(bpe: ByteBpe, id_lists: Iterable[np.ndarray]) -> pa.Array:
    return pa.array(map(bpe.decode, id_lists), pa.string())


def _split_into_leaves(
    leaf_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, value in enumerate(batch["text"]):
            text = value.as_py()
            num_leaves = 1 << ((len(text) - 1) // leaf_chars).bit_length()
            offsets = [len(text) * leaf // num_leaves for leaf in range(num_leaves + 1)]
            leaves = batch.select(["doc_id", "key"]).take([row_index] * num_leaves)
            leaves = leaves.append_column("leaf", pa.array(range(num_leaves)))
            yield leaves.append_column(
                "text", pa.array(text[start:end] for start, end in pairwise(offsets))
            )
