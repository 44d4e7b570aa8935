import hashlib
import os
from itertools import batched, pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from askmill.llm.byte_bpe import DEFAULT_FILE, ByteBpe
from askmill.llm.tokenization import decoded, encode, round_trip
from tests.llm.corpus import documents, generate_prose, add_conflicting_columns
from tests.support import sort_rows, collect_sorted_rows

# Inputs a chunk boundary can split: contractions, runs, multi-byte characters and a special token.
FRAGMENTS = [
    *"as'!0 \n\t\xa0é日🙂　\x85\x1f-=",
    "'ll",
    "re",
    " the",
    "<|endoftext|>",
    "<|",
    "ing",
]
TEXTS = st.lists(
    st.builds(
        str.__mul__,
        st.sampled_from(FRAGMENTS),
        st.sampled_from([1, 1, 1, 2, 3, 70, 301]),
    ),
    max_size=40,
).map("".join)


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(text=TEXTS, shares=st.lists(st.floats(0, 1), max_size=7))
def test_chunked_encoding_matches_full_text_encoding_for_any_split(
    bpe, library, text, shares
):
    offsets = [0, *sorted(int(fraction * len(text)) for fraction in shares), len(text)]
    chunks = [text[start:stop] for start, stop in pairwise(offsets)]
    encoded = [bpe.encode(chunk) for chunk in chunks]
    assert [ids.tolist() for ids in encoded] == [
        encode_with_reference(library, chunk) for chunk in chunks
    ]
    assert [bpe.decode(ids) for ids in encoded] == chunks
    assert bpe.concatenate(encoded).tolist() == encode_with_reference(library, text)


def test_encoding_matches_reference_across_unicode_code_points(bpe, library):
    characters = [chr(code) for code in range(0x34000) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f"{c}'s\n\n{c}a" for c in batch) for batch in batched(characters, 256)
    ]
    expected = library.encode_batch_fast(texts, add_special_tokens=False)
    assert all(
        bpe.encode(text).tolist() == encoding.ids
        for text, encoding in zip(texts, expected)
    )


def test_concatenate_handles_chunk_boundary_inside_long_run(bpe, library):
    chunks = ["\n" * 300_001, "\n" * 1_200_000 + "a"]
    token_ids = bpe.concatenate([bpe.encode(chunk) for chunk in chunks])
    assert token_ids.tolist() == encode_with_reference(library, "".join(chunks))


def test_encoding_matches_reference_for_edge_case_rows(spark, bpe, library):
    prose = generate_prose(1, 30_000, "cc")
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (3, "short"),
        (None, prose),
        (4, prose),
        (4, prose),
    ]
    rows += [
        (4, "a" * 20_001),
        (5, "日本語🙂" * 3000),
        (6, " " * 5000),
        (7, "<|endoftext|>" * 333),
    ]
    encoded_df = encode(
        add_conflicting_columns(documents(spark, rows)), bpe, leaf_chars=1000
    )
    actual = collect_sorted_rows(encoded_df.withColumn("text", decoded(spark, bpe)))
    assert actual == sort_rows(
        (i, encode_with_reference(library, text), text or "") for i, text in rows
    )


def test_decoding_matches_reference_for_invalid_token_ids(spark, bpe, library):
    partial_char_ids = encode_with_reference(library, "🙂")[:1]
    rows = [(1, [*partial_char_ids, 50256, 99_999, 64]), (2, None), (3, [None, 64])]
    tokens_df = spark.createDataFrame(rows, "id int, token_ids array<int>")
    expected = library.decode(rows[0][1], skip_special_tokens=False)
    assert collect_sorted_rows(tokens_df.select("id", decoded(spark, bpe))) == [
        (1, expected),
        (2, ""),
        (3, "a"),
    ]


def test_round_trip_returns_token_ids_counts_and_digests(spark, bpe):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert collect_sorted_rows(
        round_trip(documents(spark, [(1, "Hello world"), (2, None)]), bpe)
    ) == [
        (1, [15496, 995], 2, sha256_hex("15496,995"), sha256_hex("Hello world")),
        (2, [], 0, sha256_hex(""), sha256_hex("")),
    ]


def test_load_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
