"""A text classifier: hashed character n-grams are embedded, averaged and fed to a linear softmax.

Embeddings and softmax are trained jointly by stochastic gradient descent (Joulin et al., 2017).
An out-of-vocabulary word, such as a misspelling, shares most n-gram embeddings with similar words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from askmill.llm.arrays import RaggedArray
from askmill.llm.fitting import Calibration, softmax
from askmill.llm.sampling import Sample
from askmill.llm.words import HASH_MULTIPLIER, TokenizedTexts, code_points

BUCKET_BITS = 20

# Cross-validation folds. Every example gets an out-of-fold prediction to use for calibration.
FOLDS = 3

# Pseudocount of negative examples added to every n-gram, so a few occurrences carry little weight.
_SMOOTHING = 4

_LINE_BREAK, _GAP = ord("\n"), ord(" ")


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters: n-gram lengths, embedding size and the SGD schedule.

    A small sample is trained for more than ``epochs`` epochs to reach at least ``min_steps`` steps.
    ``pace`` computes a step size per embedding. With a single global step size, common words would
    outweigh the few discriminative ones in a long text.

    For the same reason, logits can be scaled up for longer texts. ``half_trust`` is the n-gram
    count at which that scale is half its maximum; the default disables length scaling during SGD.
    """

    lengths: tuple[int, ...]
    pace: Callable[[list[_NgramBag], np.ndarray, tuple[int, int]], np.ndarray]
    dimensions: int = 8
    epochs: int = 2
    min_steps: int = 2000
    rate: float = 1.0
    half_trust: int = 0

    def sharpness(self, bags: list[_NgramBag]) -> np.ndarray:
        """Return the scale factor for each text's mean embedding, normalized to a median of 1."""
        sizes = np.array([max(bag.size, 1) for bag in bags], np.float32)
        scales = sizes / (sizes + self.half_trust)
        return scales / np.median(scales)


class Predictions(NamedTuple):
    """Per-text label probabilities, n-gram count and fraction of n-grams seen in training."""

    probabilities: np.ndarray
    sizes: np.ndarray
    familiarity: np.ndarray


class _NgramBag(NamedTuple):
    """A text's distinct n-grams, their relative frequencies and the total count (``size``)."""

    rows: np.ndarray
    shares: np.ndarray
    size: int


@dataclass(frozen=True)
class SubwordModel:
    """A trained classifier. ``rows`` maps hash buckets to embeddings; unseen buckets use row 0."""

    labels: Sequence
    lengths: tuple[int, ...]
    rows: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    calibration: Calibration

    def read(self, texts: pa.Array) -> Predictions:
        """Classify texts without truncation. Each distinct word in the batch is embedded once."""
        tokenized = TokenizedTexts.split(texts)
        word_features = np.zeros(
            (len(tokenized.vocabulary), 2 + self.embeddings.shape[1]), np.float32
        )
        for word_indices, buckets in _hash_ngrams(
            "\n".join(tokenized.vocabulary), self.lengths
        ):
            rows = RaggedArray.from_owners(
                self.rows[buckets], word_indices, len(word_features)
            )
            word_features[:, 0] += rows.sizes
            word_features[:, 1] += rows.with_values(rows.values > 0).sums()
            word_features[:, 2:] += rows.with_values(
                self.embeddings.take(rows.values, axis=0)
            ).sums()
        totals = tokenized.lookup(word_features).sums()
        sizes = totals[:, 0]
        means = totals / np.maximum(totals[:, :1], 1)
        logits = np.einsum("td,dl->tl", means[:, 2:], self.output) + self.bias
        return Predictions(
            self.calibration.probabilities(logits, sizes), sizes, means[:, 1]
        )


def train(sample: Sample, config: TrainingConfig) -> tuple[SubwordModel, Predictions]:
    """Train on a non-empty sample and return the model and its out-of-fold predictions."""
    bags, bucket_to_row = _build_ngram_bags(sample.texts, config.lengths)
    shape = (int(bucket_to_row.max()) + 1, len(sample.labels))
    folds = np.argsort(np.argsort(sample.classes, kind="stable")) % FOLDS
    logits = np.zeros((len(bags), shape[1]))
    fold_models = []
    for fold in range(FOLDS):
        train_idx = np.flatnonzero(folds != fold)
        fold_models.append(
            _run_sgd(
                [bags[i] for i in train_idx],
                sample.classes[train_idx],
                shape,
                config,
                fold,
            )
        )
        embeddings, output, bias = fold_models[-1]
        for i in np.flatnonzero(folds == fold):
            logits[i] = bags[i].shares @ embeddings[bags[i].rows] @ output + bias

    # Average the fold models into one by concatenating their embeddings. Mean pooling commutes
    # with the output layer, so with few labels that layer is premultiplied into the embeddings.
    embeddings, output, bias = zip(*fold_models)
    embeddings = np.hstack(embeddings)
    output = np.vstack(output) / FOLDS
    bias = np.mean(bias, 0)
    if shape[1] < len(output):
        embeddings = embeddings @ output
        output = np.eye(shape[1])

    sizes = np.array([bag.size for bag in bags])
    calibration = Calibration.fit(logits, sizes, sample.classes, sample.weights)
    model = SubwordModel(
        sample.labels,
        config.lengths,
        bucket_to_row,
        embeddings,
        output,
        bias,
        calibration,
    )
    ngram_coverage = _shared_ngram_fraction(bags, shape[0])
    return model, Predictions(
        calibration.probabilities(logits, sizes), sizes, ngram_coverage
    )


def step_sizes_by_frequency(
    bags: list[_NgramBag], classes: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return step sizes that favour rare n-grams and those whose frequency depends on the label.

    Suited to labels that apply to the whole text, such as its language.
    """
    sqrt_sums = np.zeros(shape[::-1])
    totals = np.zeros(shape[0])
    for (rows, frequencies, _), label in zip(bags, classes):
        sqrt_sums[label, rows] += np.sqrt(frequencies)
        totals[rows] += frequencies
    class_counts = np.maximum(np.bincount(classes, minlength=shape[1]), 1)
    baseline = sqrt_sums.sum(axis=0) ** 2 / len(bags)
    r_squared = ((sqrt_sums**2 / class_counts[:, None]).sum(axis=0) - baseline) / (
        totals - baseline + 1e-12
    )
    return r_squared**3 / (totals + 1e-12)


def step_sizes_by_markers(
    bags: list[_NgramBag], classes: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return step sizes that favour n-grams nearly exclusive to the last label, however rare.

    Suited to a positive class triggered by any of many rare words, where negatives have no markers.
    """
    is_positive = classes == shape[1] - 1
    doc_counts = np.zeros((2, shape[0]))
    for bag, positive in zip(bags, is_positive):
        doc_counts[int(positive), bag.rows] += 1
    expected_negatives = doc_counts.sum(axis=0) * (1 - is_positive.mean())
    marker_scores = 1 - (doc_counts[0] + _SMOOTHING) / (expected_negatives + _SMOOTHING)
    return np.maximum(marker_scores, 0) ** 4


def _hash_ngrams(
    text: str, lengths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the line index and hash bucket of every n-gram in a run of letters.

    Word boundaries count as characters, which distinguishes prefixes from suffixes.
    """
    points = code_points(f"\n{unicodedata.normalize('NFC', text).lower()} ")
    line_indices = np.cumsum(points == _LINE_BREAK) - 1
    is_letter = np.strings.isalpha(points.view("U1"))
    symbols = np.where(is_letter, points, _GAP).astype(np.uint64)
    hashes = symbols * HASH_MULTIPLIER
    in_word = is_letter
    for length in range(1, max(lengths) + 1):
        if length > 1:
            hashes = (hashes[:-1] ^ symbols[length - 1 :]) * HASH_MULTIPLIER
        if length == 2:
            in_word = is_letter[:-1] | is_letter[1:]
        elif length > 2:
            in_word = in_word[:-1] & is_letter[length - 2 : -1]
        if length in lengths:
            starts = np.flatnonzero(in_word)
            yield line_indices[starts], (
                hashes[starts] >> np.uint64(64 - BUCKET_BITS)
            ).astype(np.int32)


def _build_ngram_bags(
    texts: Sequence[str], lengths: Sequence[int]
) -> tuple[list[_NgramBag], np.ndarray]:
    """Return a bag of n-grams per text and the mapping from hash bucket to embedding row."""
    bags = []
    is_used = np.zeros(1 << BUCKET_BITS, bool)
    for text in texts:
        ngrams = np.concatenate([buckets for _, buckets in _hash_ngrams(text, lengths)])
        buckets, counts = np.unique(ngrams, return_counts=True)
        bags.append(
            _NgramBag(
                buckets, (counts / max(len(ngrams), 1)).astype(np.float32), len(ngrams)
            )
        )
        is_used[buckets] = True
    bucket_to_row = np.cumsum(is_used, dtype=np.int32) * is_used
    for bag in bags:
        bag.rows[:] = bucket_to_row[bag.rows]
    return bags, bucket_to_row


def _run_sgd(
    bags: list[_NgramBag],
    classes: np.ndarray,
    shape: tuple[int, int],
    config: TrainingConfig,
    seed: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the embeddings, output layer and bias with one gradient step per text per epoch."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((shape[0], config.dimensions), np.float32)
    output = rng.standard_normal((config.dimensions, shape[1]), np.float32)
    output /= np.linalg.norm(output, axis=0)
    bias = np.zeros(shape[1], np.float32)
    if len(set(classes)) < 2:
        return embeddings, output, bias

    scales = config.sharpness(bags)
    step_sizes = _normalize_step_sizes(
        config.pace(bags, classes, shape), bags, scales, classes
    )
    epochs = max(config.epochs, -(-config.min_steps // len(bags)))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for i, learning_rate in zip(
        order, np.linspace(config.rate, 0, len(order), dtype=np.float32)
    ):
        rows = bags[i].rows
        weights = bags[i].shares * scales[i]
        vectors = embeddings.take(rows, axis=0)
        mean = weights @ vectors
        error = softmax(mean @ output + bias)
        error[classes[i]] -= 1
        if error[classes[i]] > -1e-4:
            continue
        # Clip each layer's update so that a very short text cannot destabilize training.
        steps = step_sizes[rows] * weights
        steps *= learning_rate / max(steps @ weights, 1)
        embeddings[rows] = vectors - np.outer(steps, output @ error)
        output -= np.outer(mean, error) * (learning_rate / max(mean @ mean, 1) / 10)
        bias -= error * (learning_rate / 10)
    # Calibration would scale the bias by length too, so its own offsets replace the bias.
    return embeddings, output, np.zeros_like(bias) if config.half_trust else bias


def _normalize_step_sizes(
    step_sizes: np.ndarray,
    bags: list[_NgramBag],
    scales: np.ndarray,
    classes: np.ndarray,
) -> np.ndarray:
    """Scale the step sizes so that one update moves a typical text's mean embedding by about 1."""
    magnitudes = (
        np.array([step_sizes[rows] @ frequencies**2 for rows, frequencies, _ in bags])
        * scales**2
    )
    max_median = max(np.median(magnitudes[classes == label]) for label in set(classes))
    return (step_sizes / (max_median or magnitudes.max() or 1)).astype(np.float32)


def _shared_ngram_fraction(bags: list[_NgramBag], num_rows: int) -> np.ndarray:
    """Return the fraction of each text's n-grams that also occur in another text."""
    doc_counts = np.zeros(num_rows, np.int32)
    for bag in bags:
        doc_counts[bag.rows] += 1
    return np.array([bag.shares @ (doc_counts[bag.rows] > 1) for bag in bags])
