"""Language-agnostic text quality features: character classes, word shapes and repetition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from askmill.llm.arrays import RaggedArray, sizes_to_offsets
from askmill.llm.words import TokenizedTexts, code_points

# Punctuation found in ordinary prose, which is not counted as symbols.
_PROSE_PUNCTUATION = code_points(".,;:'\"()-?’“”«»–—…。、，")

# Added to the denominator of word ratios, so that very short texts do not get extreme values.
_SMOOTHING = 5


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per untruncated text. The first column is ``log1p(num_words)``."""
    tokenized = TokenizedTexts.split(texts)
    totals = tokenized.lookup(_word_shape_features(tokenized.vocabulary)).sums()
    num_words = tokenized.codes.sizes
    num_chars = totals[:, 0]
    smoothed_num_words = num_words + _SMOOTHING
    repeats = [
        ngrams.sizes - ngrams.distinct().sizes
        for ngrams in (tokenized.codes, tokenized.shingles(3))
    ]
    return np.column_stack(
        [
            np.log1p(num_words),
            np.log1p(num_chars / np.maximum(num_words, 1)),
            totals[:, 1:5] / np.maximum(num_chars, 1)[:, None],
            np.column_stack(
                [totals[:, 5:], *repeats, _count_consecutive_repeats(tokenized.codes)]
            )
            / smoothed_num_words[:, None],
        ]
    )


def _word_shape_features(vocabulary: list[str]) -> np.ndarray:
    """Return each word's length, its letter, capital, digit and symbol counts, and binary flags."""
    lengths = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary))
    points = code_points("".join(vocabulary))
    characters = points.view("U1")
    is_letter = np.strings.isalpha(characters)
    is_digit = np.strings.isdigit(characters)
    is_punctuation = np.isin(points, _PROSE_PUNCTUATION)
    masks = [
        is_letter,
        np.strings.isupper(characters),
        is_digit,
        ~(is_letter | is_digit | is_punctuation),
    ]
    offsets = sizes_to_offsets(lengths)
    letters, capitals, digits, symbols = (
        RaggedArray(mask, offsets).sums() for mask in masks
    )
    has_punctuation = RaggedArray(is_punctuation, offsets).sums() > 0
    flags = [letters == 0, capitals > 1, symbols > 0, lengths <= 3, has_punctuation]
    return np.column_stack(
        [lengths, letters, capitals, digits, symbols, *flags]
    ).astype("f4")


def _count_consecutive_repeats(codes: RaggedArray) -> np.ndarray:
    """Count the words in each text that repeat the preceding word."""
    is_repeat = np.zeros(len(codes.values) + 1, bool)
    is_repeat[1:-1] = codes.values[1:] == codes.values[:-1]
    is_repeat[codes.offsets] = False
    return codes.with_values(is_repeat[:-1]).sums()
