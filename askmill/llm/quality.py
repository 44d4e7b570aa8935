"""Document quality scoring with hierarchical empirical Bayes.

A text classifier provides the likelihood, and other documents from the same site provide the
prior: each path's rate of good documents is shrunk toward its host's rate, which is shrunk toward
the corpus rate. Shrinkage strength is estimated from the variance between hosts and between paths,
so a small site stays near the global rate while a large one is dominated by its own data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.llm.batches import map_text
from askmill.llm.fitting import logistic_loss, minimize
from askmill.llm.rows import pack_columns
from askmill.llm.sampling import Sample, SampleSize, fit_on_sample
from askmill.llm.text_statistics import compute_text_statistics
from askmill.operators.joins import lookup
from askmill.sources.scratch import materialize, materialize_with_metrics

# Bounds on prior strength, expressed as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e6

# Clip priors away from 0 and 1 so that text evidence can always override the site prior.
_MIN_PRIOR = 1e-3


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on text statistics, each with a hinge feature at its mean."""

    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    base_rate: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_size: SampleSize = SampleSize()
    ) -> TextClassifier:
        """Fit on at most ``sample_size`` texts whose ``doc_id`` has a ``quality`` label of 0 or 1.

        If either class is missing, return a neutral model with zero weights and a 0.5 base rate.
        """
        valid_labels = labels.where(F.col("quality").isin(0, 1))
        return fit_on_sample(cls._learn, docs, "quality", sample_size, valid_labels)

    @classmethod
    def _learn(cls, sample: Sample) -> TextClassifier:
        statistics = np.vstack(
            [compute_text_statistics(chunk) for chunk in sample.pieces()]
        )
        if len(sample.labels) < 2:
            num_stats = statistics.shape[1]
            return cls(
                np.zeros(num_stats),
                np.ones(num_stats),
                np.zeros(2 * num_stats + 1),
                0.5,
            )

        means = statistics.mean(axis=0)
        scales = np.maximum(statistics.std(axis=0), 0.05)
        features = _build_features(statistics, means, scales)
        # With balanced class weights, the fitted log-odds are a log likelihood ratio.
        sample_weights = (len(features) / 2 / np.bincount(sample.classes))[
            sample.classes
        ]

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, errors = logistic_loss(
                features @ weights, sample.classes, sample_weights
            )
            return loss + weights @ weights / 2, errors @ features + weights

        weights = minimize(objective, np.zeros(features.shape[1]))
        return cls(means, scales, weights, float(sample.shares[1]))

    def evidence(self, texts: pa.Array) -> pa.Array:
        """Return each text's log likelihood ratio of good to bad, or null if it has no words."""
        statistics = compute_text_statistics(texts)
        ratios = (
            _build_features(statistics, self.means, self.scales) * self.weights
        ).sum(axis=1)
        return pa.array(ratios, mask=statistics[:, 0] == 0)


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Score the quality of each document.

    Returns ``doc_id``, ``text_score``, ``host_prior``, ``path_prior``, ``score`` and ``keep``. The
    scores and priors are probabilities that the document is good, based respectively on its full
    text alone, other documents on its host, other documents on its path, and text and path
    combined. ``keep`` is ``score >= threshold``. See ``urls`` to derive ``host`` and ``path``.

    A null host or path is treated as an empty string. A text that is null or has no words scores 0
    and does not affect its site's priors. Duplicate rows are preserved and each one is counted,
    null ids stay null, and other columns are ignored.
    """
    rows = materialize(_with_evidence(docs, F.struct("doc_id"), classifier, host, path))
    scored = _with_scores(rows, rows, classifier.base_rate)
    keep = (F.col("score") >= threshold).alias("keep")
    return scored.select(
        "row.doc_id", "text_score", "host_prior", "path_prior", "score", keep
    )


def filter_by_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``keep``, with all their columns.

    To avoid materializing texts, the classifier runs twice: for site priors, then for row scores.
    """
    rows = _with_evidence(docs, pack_columns(docs), classifier, host, path)
    scored = _with_scores(
        rows, docs.select(*_site_columns(host, path)), classifier.base_rate
    )
    return scored.where(F.col("score") >= threshold).select("row.*")


def _build_features(
    statistics: np.ndarray, means: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    z_scores = np.clip((statistics - means) / scales, -5, 5)
    return np.column_stack([np.ones(len(z_scores)), z_scores, np.maximum(z_scores, 0)])


def _site_columns(host: Column | str, path: Column | str) -> list[Column]:
    return [F.concat_ws("", host).alias("host"), F.concat_ws("", path).alias("path")]


def _with_evidence(
    docs: DataFrame,
    row: Column,
    classifier: TextClassifier,
    host: Column | str,
    path: Column | str,
) -> DataFrame:
    evidence = map_text(docs.sparkSession, classifier.evidence, "double").alias(
        "evidence"
    )
    return docs.select(row.alias("row"), "doc_id", *_site_columns(host, path), evidence)


def _posterior(prior: Column) -> Column:
    """Update ``prior`` with the ``evidence`` column using Bayes' rule."""
    clipped = F.least(F.greatest(prior, F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR))
    return clipped / (clipped + (1 - clipped) * F.exp(-F.col("evidence")))


def _with_scores(rows: DataFrame, site_keys: DataFrame, base_rate: float) -> DataFrame:
    """Add scores and priors. ``site_keys`` is a cheap host/path projection used to detect skew."""
    rows = rows.withColumn("own", _posterior(F.lit(base_rate)))
    site_stats, prior = _aggregate_site_stats(rows, base_rate)
    joined = lookup(
        rows,
        site_stats,
        ["host", "path"],
        "left",
        spread_by=["doc_id", "evidence"],
        skew_of=site_keys,
    )

    # Use leave-one-out priors so that a document's own evidence is not counted twice.
    text_score = F.coalesce("own", F.lit(0.0))
    has_score = F.col("own").isNotNull().cast("int")
    path_good = F.col("good") - text_score
    path_docs = F.col("docs") - has_score
    off_path_docs = F.col("host_docs") - F.col("docs") + prior.host_strength
    off_path_good = (
        F.col("host_good") - F.col("good") + prior.host_strength * prior.rate
    )
    # The host's other paths get less weight as between-path variance increases.
    weight = 1 / (1 / off_path_docs + 1 / prior.path_strength)
    score_columns = {
        "text_score": text_score,
        "host_prior": (path_good + off_path_good) / (path_docs + off_path_docs),
        "path_prior": (path_good + weight * off_path_good / off_path_docs)
        / (path_docs + weight),
    }
    score = F.coalesce(_posterior(F.col("path_prior")), F.lit(0.0))
    # Round because floating-point sums vary in their last digits with row order.
    return joined.withColumns(score_columns).withColumn("score", F.round(score, 9))


@dataclass(frozen=True)
class _HierarchicalPrior:
    """The global rate of good documents, and each level's prior strength as a pseudo-count."""

    rate: float
    host_strength: float = _MAX_STRENGTH
    path_strength: float = _MAX_STRENGTH


def _aggregate_site_stats(
    rows: DataFrame, base_rate: float
) -> tuple[DataFrame, _HierarchicalPrior]:
    """Aggregate expected good-document counts by path and host, and estimate the prior."""
    text_score = F.coalesce("own", F.lit(0.0))
    docs = F.col("docs")
    good = F.col("good")
    path_stats = materialize(
        rows.groupBy("host", "path").agg(
            F.count("own").alias("docs"),
            F.sum(text_score).alias("good"),
            F.sum(text_score**2).alias("squares"),
        )
    )
    host_stats, totals = materialize_with_metrics(
        path_stats.groupBy("host").agg(
            F.sum(docs).alias("host_docs"),
            F.sum(good).alias("host_good"),
            F.count_if(docs > 0).alias("paths"),
            F.sum("squares").alias("by_doc"),
            F.sum(F.try_divide(good**2, docs)).alias("by_path"),
            F.try_divide(F.sum(docs**2), F.sum(docs)).alias("path_size"),
        ),
        docs=F.sum("host_docs"),
        good=F.sum("host_good"),
        hosts=F.count_if(F.col("host_docs") > 0),
        by_host=F.sum(F.try_divide(F.col("host_good") ** 2, "host_docs")),
        host_size=F.try_divide(F.sum(F.col("host_docs") ** 2), F.sum("host_docs")),
        **{name: F.sum(name) for name in ("paths", "by_doc", "by_path", "path_size")},
    )
    joined = lookup(path_stats, host_stats, "host", spread_by="path")
    site_stats = materialize(
        joined.select("host", "path", docs, good, "host_docs", "host_good")
    )
    if not totals["docs"]:
        return site_stats, _HierarchicalPrior(base_rate)

    corpus = (1, totals["good"] ** 2 / totals["docs"])
    by_host, by_path, by_doc = (
        (totals[f"{level}s"], totals[f"by_{level}"])
        for level in ("host", "path", "doc")
    )
    return site_stats, _HierarchicalPrior(
        totals["good"] / totals["docs"],
        _estimate_prior_strength(corpus, by_host, by_doc, totals["host_size"]),
        _estimate_prior_strength(by_host, by_path, by_doc, totals["path_size"]),
    )


def _estimate_prior_strength(
    parents: tuple, groups: tuple, docs: tuple, group_size: float
) -> float:
    """Estimate the parent prior's pseudo-count from the ANOVA intraclass correlation.

    Each level is a tuple of its member count and the sum of its members' ``good ** 2 / docs``.
    ``group_size`` is the document-weighted mean group size, summed over parents.
    """
    dof_between, ss_between = np.subtract(groups, parents)
    dof_total, ss_total = np.subtract(docs, parents)
    denominator = docs[0] - group_size - dof_between
    if denominator < 1e-6 or ss_total < 1e-9 * docs[0]:
        return _MAX_STRENGTH
    correlation = (ss_between / (ss_total / dof_total) - dof_between) / denominator
    return max(1 / max(float(correlation), 1 / (1 + _MAX_STRENGTH)) - 1, _MIN_STRENGTH)
