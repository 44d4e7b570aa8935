"""A bounded sample of labelled texts, which is all that a classifier is fitted on."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.llm.batches import pieces, prepare_workers, sanitize_text
from askmill.operators.joins import lookup
from askmill.sources.scratch import materialize


@dataclass(frozen=True)
class SampleSize:
    """At most ``rows`` distinct texts, of at most ``text_bytes`` in all. No text is cut."""

    rows: int = 6000
    text_bytes: int = 16 << 20


@dataclass(frozen=True)
class Sample:
    """Texts, the position of each one's label in ``labels``, and each label's share of all rows."""

    texts: list[str]
    classes: np.ndarray
    labels: list
    shares: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """A weight per text, 1 on average, that gives the labels their true shares again."""
        return (self.shares * len(self.texts) / np.bincount(self.classes))[self.classes]

    def pieces(self) -> Iterator[pa.Array]:
        """The texts as a task would get them."""
        return pieces(pa.array(self.texts, pa.string()))


_EMPTY_SAMPLE = Sample([], np.zeros(0, int), [], np.zeros(0))


def draw_sample(
    docs: DataFrame, label: str, size: SampleSize, labels: DataFrame | None = None
) -> Sample:
    """Draw about equally many distinct texts for each value of the column ``label``.

    That column is one of ``docs``, or of ``labels`` where these are given by ``doc_id``. Rows
    without a label or a text take no part, and a text with two labels is an example of both. Texts
    are chosen by their hashes, so ids, order, partitioning and copies make no difference.
    """
    return fit_on_sample(lambda sample: sample, docs, label, size, labels)


def fit_on_sample[Model](
    fit: Callable[[Sample], Model],
    docs: DataFrame,
    label: str,
    size: SampleSize,
    labels: DataFrame | None = None,
) -> Model:
    """What ``fit`` makes of the sample that ``draw_sample`` describes, which may be empty.

    Fitting takes many times the memory of the texts. So it runs in a task, and only its result
    reaches the machine that submits the job.
    """
    texts = docs.where(F.octet_length("text") > 0)
    measures = [
        F.xxhash64("text").alias("digest"),
        F.octet_length("text").alias("bytes"),
    ]
    if labels is None:
        marked = texts.select(F.col(label).alias("label"), *measures)
    else:
        known = labels.select("doc_id", F.col(label).alias("label")).distinct()
        measured = texts.select("doc_id", *measures)
        marked = lookup(measured, known, "doc_id", spread_by="digest", skew_of=docs)
    examples = materialize(
        marked.select("label", "digest", "bytes").dropna().distinct()
    )

    counts = dict(examples.groupBy("label").count().limit(size.rows + 1).collect())
    if len(counts) > size.rows:
        raise ValueError(f"{label} has more values than the sample has rows")
    if not counts:
        return fit(_EMPTY_SAMPLE)
    # The broadcast has at most ``size.rows`` rows, and no text.
    chosen = F.broadcast(_select_balanced_examples(examples, counts, size))
    found = texts.select(measures[0], sanitize_text("text").alias("text")).join(
        chosen, "digest"
    )
    rows = found.groupBy("position", "label").agg(F.min("text").alias("text"))
    fitted = (
        rows.repartition(1)
        .mapInArrow(partial(_fit_and_serialize, fit, counts), "model binary")
        .collect()
    )
    return (
        pickle.loads(zlib.decompress(fitted[0].model)) if fitted else fit(_EMPTY_SAMPLE)
    )


def _select_balanced_examples(
    examples: DataFrame, counts: dict, size: SampleSize
) -> DataFrame:
    """Take examples from all labels in turn, for as long as they fit, and give each a position."""
    prepare_workers(examples.sparkSession)
    count = F.create_map(*[F.lit(each) for pair in counts.items() for each in pair])[
        F.col("label")
    ]
    # A hash spread over a label's count is about the example's rank within that label.
    turn = F.pmod("digest", F.lit(1 << 52)) / (1 << 52) * count
    drawn = (
        examples.where(turn < size.rows)
        .orderBy(turn, "digest", "label")
        .limit(size.rows)
    )
    in_order = drawn.coalesce(1).sortWithinPartitions(turn, "digest", "label")
    placed = in_order.withColumn("position", F.monotonically_increasing_id())
    return materialize(
        placed.mapInArrow(partial(_take_within_budget, size.text_bytes), placed.schema)
    )


def _take_within_budget(
    room: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fits = np.zeros(len(batch), bool)
        for row, needed in enumerate(batch["bytes"].to_pylist()):
            if needed <= room:
                fits[row] = True
                room -= needed
        yield batch.filter(fits)


def _fit_and_serialize(
    fit: Callable[[Sample], object], counts: dict, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = sorted(
        (row for each in batches for row in each.to_pylist()),
        key=itemgetter("position"),
    )
    if not rows:
        return
    names = sorted({row["label"] for row in rows})
    totals = np.array([counts[name] for name in names], float)
    classes = np.array([names.index(row["label"]) for row in rows], int)
    model = fit(
        Sample([row["text"] for row in rows], classes, names, totals / totals.sum())
    )
    yield pa.record_batch({"model": [zlib.compress(pickle.dumps(model), level=1)]})
