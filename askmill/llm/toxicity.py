"""Toxicity scoring with averaged subword embeddings, which generalize to unseen misspellings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.llm.batches import map_text
from askmill.llm.sampling import Sample, SampleSize, fit_on_sample
from askmill.llm.subwords import (
    SubwordModel,
    TrainingConfig,
    step_sizes_by_markers,
    train,
)

# Scale by length, because a few insults make a text toxic no matter how long it is.
_TRAINING_CONFIG = TrainingConfig(
    (3, 4, 5, 6), step_sizes_by_markers, epochs=3, rate=4.0, half_trust=30_000
)


@dataclass(frozen=True)
class ToxicityScorer:
    """Predicts the calibrated probability that a text would be labelled toxic."""

    model: SubwordModel | None

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_size: SampleSize = SampleSize()
    ) -> ToxicityScorer:
        """Train on at most ``sample_size`` texts whose ``doc_id`` has a ``toxic`` label of 0 or 1.

        Toxic texts are rare, so they get up to half of the sample; calibration corrects this bias.
        """
        valid_labels = labels.where(F.col("toxic").isin(0, 1))
        return fit_on_sample(cls._learn, docs, "toxic", sample_size, valid_labels)

    @classmethod
    def _learn(cls, sample: Sample) -> ToxicityScorer:
        return cls(train(sample, _TRAINING_CONFIG)[0] if 1 in sample.labels else None)

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) per row.

        The full text is scored and other columns are ignored. Null ids and duplicate rows are
        preserved. A text that is null or has no letters scores 0, as does every text if the
        training sample had no toxic examples.
        """
        scored = docs.select(
            "doc_id", map_text(docs.sparkSession, self._rate, "double")
        )
        predicted = (F.col("score") >= threshold).cast("int")
        return scored.toDF("doc_id", "score").withColumn("predicted", predicted)

    def _rate(self, texts: pa.Array) -> pa.Array:
        if self.model is None:
            return pa.array(np.zeros(len(texts)))
        probabilities, ngram_counts, _ = self.model.read(texts)
        return pa.array(
            np.where(
                ngram_counts > 0, probabilities[:, self.model.labels.index(1)], 0.0
            )
        )
