"""Language identification from averaged subword embeddings, with calibrated rejection."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from askmill.llm.batches import map_text, to_struct_array
from askmill.llm.sampling import Sample, SampleSize, fit_on_sample
from askmill.llm.subwords import (
    SubwordModel,
    TrainingConfig,
    step_sizes_by_frequency,
    train,
)

UNDETERMINED = "und"

_TRAINING_CONFIG = TrainingConfig(lengths=(1, 2, 3, 4), pace=step_sizes_by_frequency)
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, rejected: boolean>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Predicts the most likely known language of a text and flags unreliable predictions.

    A text is rejected if it has no letters, if the calibrated probability is below ``min_score``
    (mixed-language or too short to classify), or if less than ``min_familiarity`` of its character
    n-grams occurred in training (an unseen script or language).
    """

    model: SubwordModel | None
    min_score: float = 0.0
    min_familiarity: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_size: SampleSize = SampleSize(),
        confidence: float = 0.8,
        max_loss: float = 0.002,
    ) -> LanguageIdentifier:
        """Train on at most ``sample_size`` rows that have both ``text`` and ``lang``.

        Both thresholds are calibrated on held-out predictions. ``min_score`` is ``confidence``,
        lowered if that would reject more than a ``max_loss`` fraction of the correct predictions.
        ``min_familiarity`` is half the ``max_loss`` quantile of their n-gram coverage.
        """
        return fit_on_sample(
            partial(cls._learn, confidence, max_loss), docs, "lang", sample_size
        )

    @classmethod
    def _learn(
        cls, confidence: float, max_loss: float, sample: Sample
    ) -> LanguageIdentifier:
        if not sample.texts:
            return cls(None)
        model, held_out = train(sample, _TRAINING_CONFIG)
        is_correct = (held_out.probabilities.argmax(axis=1) == sample.classes) & (
            held_out.sizes > 0
        )
        if not is_correct.any():
            return cls(model)
        score_quantile = np.quantile(
            held_out.probabilities.max(axis=1)[is_correct], max_loss
        )
        coverage_quantile = np.quantile(held_out.familiarity[is_correct], max_loss)
        return cls(model, min(confidence, score_quantile), coverage_quantile / 2)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for every row.

        Predictions use the full text and ignore other columns. Duplicate rows and null ids are
        preserved. A text that is null or has no letters is ``und`` with score 0. Ties go to the
        language that sorts first. If there was no training data, every text is ``und``, and only
        those without letters are rejected.
        """
        return docs.select("doc_id", self._verdict(docs).alias("is")).select(
            "doc_id", "is.*"
        )

    def keep_identified(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that ``identify`` rejects, keeping all columns. Does not shuffle."""
        return docs.where(~self._verdict(docs)["rejected"])

    def _verdict(self, docs: DataFrame) -> Column:
        return map_text(docs.sparkSession, self._judge, _PREDICTION_SCHEMA)

    def _judge(self, texts: pa.Array) -> pa.Array:
        if self.model is None:
            return to_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
                rejected=pc.invert(pc.match_substring_regex(texts, r"\pL")),
            )
        probabilities, sizes, coverage = self.model.read(texts)
        labels = pa.array([UNDETERMINED, *self.model.labels], pa.string())
        score = np.where(sizes > 0, probabilities.max(axis=1), 0.0)
        return to_struct_array(
            lang_pred=labels.take(
                np.where(sizes > 0, probabilities.argmax(axis=1) + 1, 0)
            ),
            score=score,
            rejected=(sizes == 0)
            | (score < self.min_score)
            | (coverage < self.min_familiarity),
        )
