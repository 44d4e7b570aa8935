"""Word tokenization and shingling for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from xxhash import xxh3_64_intdigest

from askmill.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges

# An odd number with well-mixed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PUNCTUATION_PATTERN = regex.compile(r"[^\p{L}\p{M}\p{N}\n]+")


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts encoded as indices into the batch vocabulary, so each word is processed only once."""

    vocabulary: list[str]
    codes: RaggedArray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace, without normalization."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = RaggedArray(
            encoded.indices.to_numpy(),
            sizes_to_offsets(word_lists.value_lengths().to_numpy()),
        )
        return cls._without_blanks(encoded.dictionary.to_numpy(False).tolist(), codes)

    @classmethod
    def plain(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize, then case-fold each word and keep only its letters and digits."""
        tokenized = cls.split(texts)
        normalized = _PUNCTUATION_PATTERN.sub(
            "", "\n".join(tokenized.vocabulary).casefold()
        )
        return cls._without_blanks(normalized.split("\n"), tokenized.codes)

    @classmethod
    def _without_blanks(
        cls, vocabulary: list[str], codes: RaggedArray
    ) -> TokenizedTexts:
        is_word = np.fromiter(map(bool, vocabulary), bool, len(vocabulary))
        return cls(
            vocabulary, codes if is_word.all() else codes.where(is_word[codes.values])
        )

    def lookup(self, table: np.ndarray) -> RaggedArray:
        """Map every word to its entry in ``table``, which is indexed by vocabulary position."""
        return self.codes.with_values(table.take(self.codes.values, axis=0))

    @cached_property
    def hashes(self) -> RaggedArray:
        """A 64-bit hash of every word, stable across batches."""
        word_hashes = map(xxh3_64_intdigest, map(str.encode, self.vocabulary))
        return self.lookup(np.fromiter(word_hashes, np.uint64, len(self.vocabulary)))

    def shingles(self, width: int) -> RaggedArray:
        """Return a 64-bit hash of every ``width``-word shingle, in order and including duplicates.

        A text shorter than ``width`` yields a single shingle, and a text without words yields none.
        """
        sizes = self.hashes.sizes
        padding = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
        padded = np.insert(
            self.hashes.values, np.repeat(self.hashes.offsets[1:], padding), 0
        )
        rolling_hashes = padded
        for shift in range(1, width):
            rolling_hashes = rolling_hashes[:-1] * HASH_MULTIPLIER + padded[shift:]
        counts = np.maximum(sizes + padding - width + 1, 0)
        starts = sizes_to_offsets(sizes + padding)[:-1]
        return RaggedArray(
            rolling_hashes[concat_ranges(starts, counts)], sizes_to_offsets(counts)
        )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
