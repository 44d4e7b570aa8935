"""Licence detection: a classifier scores every paragraph, and template matching confirms the hits.

The classifier is one logistic regression per licence family over sparse word unigrams and bigrams,
so a paragraph may have several licences. An additional class, ``unknown``, covers notices for
licences outside the known families. All classes are calibrated on held-out examples.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.llm import license_notices
from askmill.llm.arrays import HashIndex, RaggedArray
from askmill.llm.batches import map_text
from askmill.llm.fitting import logistic_loss, minimize
from askmill.llm.license_notices import (
    LICENSE_CLAUSES,
    HARD_NEGATIVES,
    NOTICE_TEMPLATES,
    LICENSE_NAMES,
    UNKNOWN,
)
from askmill.llm.sampling import SampleSize, draw_sample
from askmill.llm.words import TokenizedTexts

_EXAMPLES, _HELD_BACK = 6000, 1200
_PENALTY = 0.05
_LONG_NOTICE_WORDS = 12

# A newline ends a paragraph, unless the sentence continues in lower case after any comment markers.
_PARAGRAPH_BREAK = re.compile(r"\n(?:(?<=[.!?\n]\n)|(?![ \t*#/]*[a-z]))")
_LEGAL_TERMS_PATTERN = re.compile(
    r"licen[cs]|copyright|rights|permission|public domain", re.IGNORECASE
)
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)

_NOTICES_SCHEMA = "array<struct<start: int, end: int, family: string, probability: double, match: double>>"
_NOTICE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "family": pa.string(),
        "probability": pa.float64(),
        "match": pa.float64(),
    }
)


class _NgramVectorizer:
    """Builds a vocabulary of word unigrams and bigrams, and maps texts to feature indices."""

    def __init__(self, texts: Sequence[str]):
        vocabulary = np.unique(
            np.concatenate([ngrams.values for ngrams in self._grams(texts)])
        )
        self.count = len(vocabulary)
        self._index = HashIndex(vocabulary)

    def of(self, texts: Sequence[str]) -> RaggedArray:
        pairs = []
        for ngrams in self._grams(texts):
            positions, features = self._index.find(ngrams.values)
            pairs.append(ngrams.owners[positions] * self.count + features)
        pairs = np.sort(np.concatenate(pairs))
        row_indices, features = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], self.count
        )
        return RaggedArray.from_owners(features, row_indices, len(texts))

    @staticmethod
    def _grams(texts: Sequence[str]) -> list[RaggedArray]:
        normalized = [
            text.encode().translate(_NORMALIZATION_TABLE).replace(b"licenc", b"licens")
            for text in texts
        ]
        words = TokenizedTexts.split(
            pa.array(normalized, pa.binary()).view(pa.string())
        )
        return [words.hashes, words.shingles(2)]


@dataclass(frozen=True)
class LicenseScanner:
    """Detects licence notices. ``families`` ends with ``unknown``, and ``weights`` is calibrated.

    A family is reported if its probability is at least ``min_probability`` and the paragraph
    contains at least ``min_match`` of one of its templates, with n-grams weighted by inverse family
    frequency. A likely notice that matches no template is reported as ``unknown``.
    """

    families: list[str]
    features: _NgramVectorizer
    weights: np.ndarray
    bias: np.ndarray
    templates: list[RaggedArray]
    rarity: np.ndarray
    min_probability: float
    min_match: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_size: SampleSize = SampleSize(1000, 4 << 20),
        min_probability: float = 0.5,
        min_match: float = 0.5,
    ) -> LicenseScanner:
        """Train on augmented known notices mixed with text from at most ``sample_size`` rows."""
        sample = draw_sample(
            docs.select("text", F.lit(0).alias("any")), "any", sample_size
        )
        paragraphs = (
            paragraph
            for text in sample.texts
            for paragraph in _PARAGRAPH_BREAK.split(text)
        )
        notices_by_family = license_notices.templates()
        vectorizer = _NgramVectorizer(
            [
                *HARD_NEGATIVES,
                *(text for texts in notices_by_family.values() for text in texts),
            ]
        )
        templates = [vectorizer.of(texts) for texts in notices_by_family.values()]
        family_features = np.concatenate(
            [np.unique(family_templates.values) for family_templates in templates]
        )
        inverse_frequency = 1 / np.maximum(
            np.bincount(family_features, minlength=vectorizer.count), 1
        )

        texts, labels = _generate_training_examples(
            notices_by_family, [p for p in paragraphs if _is_negative_example(p)]
        )
        train_features = vectorizer.of(texts[_HELD_BACK:])
        weights, bias = _fit_logistic_regression(
            train_features, labels[_HELD_BACK:], vectorizer.count
        )
        held_out_logits = _compute_logits(
            vectorizer.of(texts[:_HELD_BACK]), weights, bias
        )
        scales, shifts = _fit_platt_scaling(held_out_logits, labels[:_HELD_BACK])
        model = (weights * scales).astype(np.float32), bias * scales + shifts
        return cls(
            list(notices_by_family),
            vectorizer,
            *model,
            templates,
            inverse_frequency,
            min_probability,
            min_match,
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the sorted ``licenses`` detected and their ``notices`` for every row.

        A notice has the ``start`` and ``end`` of its paragraph in code points, the ``family``, its
        ``probability`` and the ``match`` score of the best template. Every paragraph of the full
        text is scanned. A null or empty text has no notices. Duplicate rows and null ids are
        preserved, and other columns are ignored.
        """
        notices = map_text(docs.sparkSession, self.notices, _NOTICES_SCHEMA).alias(
            "notices"
        )
        licenses = F.array_sort(F.array_distinct("notices.family")).alias("licenses")
        return docs.select("doc_id", notices).select("doc_id", licenses, "notices")

    def notices(self, texts: pa.Array) -> pa.Array:
        """Return the notices detected in each text, in order of appearance."""
        paragraphs, row_indices, starts = [], [], []
        for row, text in enumerate(texts.to_pylist()):
            doc_paragraphs = _PARAGRAPH_BREAK.split(text)
            paragraphs += doc_paragraphs
            row_indices += [row] * len(doc_paragraphs)
            starts += accumulate(
                (len(paragraph) + 1 for paragraph in doc_paragraphs[:-1]), initial=0
            )
        features = self.features.of(paragraphs)
        probabilities = np.exp(
            -np.logaddexp(0, -_compute_logits(features, self.weights, self.bias))
        )

        notices_by_row = [[] for _ in range(len(texts))]
        for i in np.flatnonzero((probabilities >= self.min_probability).any(axis=1)):
            span = (starts[i], starts[i] + len(paragraphs[i]))
            confirmed = self._confirm(features[i], probabilities[i])
            notices_by_row[row_indices[i]] += [
                span + detection for detection in confirmed
            ]
        return pa.array(notices_by_row, pa.list_(_NOTICE_TYPE))

    def _confirm(self, features: np.ndarray, probabilities: np.ndarray) -> list[tuple]:
        """Return the predicted families that match a template, falling back to ``unknown``."""
        ngram_weights = np.zeros(self.features.count)
        ngram_weights[features] = self.rarity[features]
        confirmed = []
        for family in np.flatnonzero(probabilities[:-1] >= self.min_probability):
            templates = self.templates[family]
            overlap, total = (
                templates.with_values(weights[templates.values]).sums()
                for weights in (ngram_weights, self.rarity)
            )
            if (match := (overlap / total).max()) >= self.min_match:
                confirmed.append((self.families[family], probabilities[family], match))
        return confirmed or [(UNKNOWN, probabilities.max(), None)]


def _is_negative_example(paragraph: str) -> bool:
    """Check whether a corpus paragraph is safe to use as a negative training example."""
    quotes_clause = any(
        clause in paragraph
        for clauses in LICENSE_CLAUSES.values()
        for clause in clauses
    )
    return not quotes_clause and not _LEGAL_TERMS_PATTERN.search(paragraph)


def _generate_training_examples(
    notices_by_family: dict[str, list[str]], negatives: list[str]
) -> tuple[list[str], np.ndarray]:
    """Generate paragraphs that mix up to two notices with other text, and their multi-hot labels."""
    rng = random.Random(0)
    families = list(notices_by_family)
    unused = rng.sample(negatives, len(negatives))
    texts = []
    labels = np.zeros((_EXAMPLES, len(families)))
    for row in range(_EXAMPLES):
        parts = rng.sample(HARD_NEGATIVES, rng.choice([0, 0, 1, 2]))
        parts += [unused.pop() for _ in range(min(rng.choice([0, 1, 3]), len(unused)))]
        for column in rng.sample(range(len(families)), rng.choice([0, 1, 1, 1, 2])):
            parts.append(
                _sample_notice(
                    families[column], notices_by_family[families[column]], rng
                )
            )
            labels[row, column] = 1
        texts.append(" ".join(rng.sample(parts, len(parts))))
    return texts, labels


def _sample_notice(family: str, notices: list[str], rng: random.Random) -> str:
    """Sample a family's notice. Long ones may drop words to simulate wrapping or paraphrasing."""
    if family == UNKNOWN and rng.random() < 0.5:
        return rng.choice(NOTICE_TEMPLATES).format("unheard License")
    notice = rng.choice(
        rng.choice([notices, notices, LICENSE_CLAUSES.get(family, notices)])
    )
    words = notice.split()
    if len(words) < _LONG_NOTICE_WORDS or any(
        name in notice for name in LICENSE_NAMES.get(family, ())
    ):
        return notice
    start = rng.randint(0, len(words) - _LONG_NOTICE_WORDS)
    excerpt = words[start : rng.randint(start + _LONG_NOTICE_WORDS, len(words))]
    return " ".join(word for word in excerpt if rng.random() > 0.1)


def _compute_logits(
    features: RaggedArray, weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    return features.with_values(weights.take(features.values, axis=0)).sums() + bias


def _fit_logistic_regression(
    features: RaggedArray, labels: np.ndarray, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one logistic regression per class, and return the feature weights and biases."""
    order = np.argsort(features.values, kind="stable")
    rows_by_feature = RaggedArray.from_owners(
        features.owners[order], features.values[order], num_features
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        loss, errors = logistic_loss(_compute_logits(features, weights, bias), labels)
        gradient = np.vstack(
            [
                _compute_logits(rows_by_feature, errors, _PENALTY * weights),
                errors.sum(axis=0),
            ]
        )
        return loss + _PENALTY * np.vdot(weights, weights) / 2, gradient

    fitted_params = minimize(
        objective, np.zeros((num_features + 1, labels.shape[1])), steps=100
    )
    return fitted_params[:-1], fitted_params[-1]


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a scale and a shift per class, using Platt scaling with smoothed targets."""
    positives = labels.sum(axis=0)
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = logistic_loss(logits * params[0] + params[1], targets)
        return loss, np.stack([(errors * logits).sum(axis=0), errors.sum(axis=0)])

    return minimize(
        objective, np.stack([np.ones_like(positives), np.zeros_like(positives)])
    )
