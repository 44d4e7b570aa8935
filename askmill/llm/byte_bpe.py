"""Byte-level BPE tokenizer: encoding, decoding and concatenation of token sequences."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

# Pattern the byte-level pre-tokenizer uses to split text before BPE merges are applied.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Vocabulary files map these bytes to themselves and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Minimum number of tokens at each end of a re-encoded window that must match the original.
_MIN_AGREEMENT = 16

# tiktoken is several times faster than tokenizers, but fails on a million consecutive spaces.
_MAX_FAST_CHARS = 500_000


@dataclass(frozen=True)
class ByteBpe:
    """Tokenizer that exactly matches the tokenizers library for the JSON in ``definition``.

    Special tokens are recognised in the text but not added, and nothing is truncated or padded.
    """

    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> ByteBpe:
        """Load a tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

        The file is only required on the driver.
        """
        tokenizer_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        )
        definition = tokenizer_path.read_text("utf-8")
        if not _is_plain_byte_bpe(json.loads(definition)):
            raise ValueError(
                "only byte-level BPE that leaves the text as it is can be joined"
            )
        return cls(definition)

    def encode(self, text: str) -> np.ndarray:
        if len(text) > _MAX_FAST_CHARS:
            encoded = _load_tokenizer(self.definition).encode(
                text, add_special_tokens=False
            )
            return np.array(encoded.ids, np.int32)
        return self._merger.encode_to_numpy(text, allowed_special="all").view(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        return self._merger.decode(
            ids[(ids >= 0) & (ids < self._merger.n_vocab)].tolist()
        )

    def concatenate(self, chunks: Sequence[np.ndarray]) -> np.ndarray:
        """Combine the token ids of consecutive text chunks using a binary tree reduction."""
        if len(chunks) == 1:
            return chunks[0]
        mid = len(chunks) // 2
        return self.join(self.concatenate(chunks[:mid]), self.concatenate(chunks[mid:]))

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the token ids of two concatenated texts, given the token ids of each.

        A window around the boundary is re-encoded, doubling in size until its leading and trailing
        tokens match the originals. Tokens beyond these margins are unaffected, because more distant
        context cannot cause BPE to merge two adjacent tokens.
        """
        # A special token split by the boundary must fit entirely between the two margins.
        special_token_lengths = [
            len(token.encode()) for token in self._merger.special_tokens_set
        ]
        margin = max([_MIN_AGREEMENT, *special_token_lengths])
        window_radius = 2 * margin
        while True:
            start = self._character_start(left, max(len(left) - window_radius, 0), -1)
            stop = self._character_start(right, min(window_radius, len(right)), 1)
            old_ids = np.concatenate([left[start:], right[:stop]])
            new_ids = self.encode(self.decode(old_ids))
            left_matches = start == 0 or np.array_equal(
                new_ids[:margin], old_ids[:margin]
            )
            right_matches = stop == len(right) or np.array_equal(
                new_ids[-margin:], old_ids[-margin:]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], new_ids, right[stop:]])
            window_radius *= 2

    def _character_start(self, ids: np.ndarray, position: int, step: int) -> int:
        """Return the nearest token position on a UTF-8 character boundary, moving by ``step``."""
        get_token_bytes = self._merger.decode_single_token_bytes
        while (
            0 < position < len(ids) and get_token_bytes(ids[position])[0] & 0xC0 == 0x80
        ):
            position += step
        return position

    @property
    def _merger(self) -> tiktoken.Encoding:
        return _merger(self.definition)


@lru_cache(maxsize=1)
def _merger(definition: str) -> tiktoken.Encoding:
    config = json.loads(definition)
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    codepoint_to_byte = {
        0x100 + offset: byte for offset, byte in enumerate(non_printable_bytes)
    }
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): token_id
        for token, token_id in config["model"]["vocab"].items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        "bpe",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or config["normalizer"]
    ):
        return False
    unsupported_options = [
        pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *[
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        ],
    ]
    if any(unsupported_options):
        return False
    # Token ids are used as merge ranks, so they must follow the merge order.
    merged_token_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_token_ids == sorted(merged_token_ids)
