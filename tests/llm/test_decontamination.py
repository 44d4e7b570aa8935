import random
from unittest import mock

import pyarrow as pa
import pytest

from askmill.llm import decontamination
from askmill.llm.decontamination import (
    ContainmentConfig,
    ContainmentIndex,
    drop_leaks,
    find_leaks,
)
from tests.llm.corpus import (
    documents,
    replace_words,
    build_shingle_set,
    to_string_array,
    add_conflicting_columns,
    words,
)
from tests.support import get_physical_plan, collect_sorted_rows


def generate_passage(seed, count):
    return " ".join(words(seed, count))


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_index_matches_brute_force(threshold):
    rng = random.Random(0)
    item_texts = [
        generate_passage(i, rng.choice([5, 6, 9, 13, 20, 21, 37, 68, 150, 600]))
        for i in range(60)
    ]
    texts = [
        f"{generate_passage(i + 1000, i)} {replace_words(rng.choice(item_texts), i, i % 4)} {generate_passage(i + 5000, 300)}"
        for i in range(300)
    ]
    index = ContainmentIndex(
        pa.array(range(60)),
        to_string_array(*item_texts),
        ContainmentConfig(5, threshold),
    )
    with mock.patch.object(
        decontamination, "overlap", wraps=decontamination.overlap
    ) as overlap_spy:
        actual = index.leaks(to_string_array(*texts)).to_pylist()
    assert overlap_spy.call_count <= len(texts)
    item_shingles = [build_shingle_set(item_text, 5) for item_text in item_texts]
    for text, leaks in zip(texts, actual):
        doc_shingles = build_shingle_set(text, 5)
        scores = [
            (item_id, len(shingles & doc_shingles) / len(shingles))
            for item_id, shingles in enumerate(item_shingles)
        ]
        expected = [
            (item_id, containment)
            for item_id, containment in scores
            if containment >= threshold
        ]
        assert [tuple(leak.values()) for leak in leaks] == expected


@pytest.mark.parametrize("windows_per_probe", [3, 512])
@pytest.mark.parametrize(
    ("starts", "length"),
    [(range(0, 133, 19), 19), (range(104), 5)],
    ids=["pieces", "shingles"],
)
def test_detects_item_split_into_distant_fragments(starts, length, windows_per_probe):
    # Build synthetic benchmark items and documents that quote them in fragments.
    item_tokens = [words(i, 133) for i in range(40)]
    filler = f" {generate_passage(1000, 600)} "
    texts = [
        filler.join(" ".join(tokens[start : start + length]) for start in starts)
        for tokens in item_tokens
    ]
    index = ContainmentIndex(
        pa.array(range(40)),
        to_string_array(*map(" ".join, item_tokens)),
        ContainmentConfig(),
    )
    with mock.patch.object(decontamination, "_WINDOWS_PER_PROBE", windows_per_probe):
        actual = index.leaks(to_string_array(*texts)).to_pylist()
    assert [[leak["item_id"] for leak in leaks] for leaks in actual] == [
        [i] for i in range(40)
    ]


BENCHMARK_ITEM = "a b c d e f g h i j k l m n"
BENCHMARK = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, "yes"),
    (3, None),
    (4, "?"),
    (None, generate_passage(1, 80)),
]
ROWS = [
    *[(1, None), (2, ""), (3, "yes and no"), (4, "a b c d e f g h i j k")],
    # Duplicate rows with containment exactly at the threshold.
    *[(5, "a b c d e f g h i j k l")] * 2,
    *[
        (6, "Yes!"),
        (
            7,
            f"{generate_passage(7, 300_000)} {BENCHMARK_ITEM.upper().replace(' ', ',\n')}.",
        ),
    ],
    # A benchmark item split into two distant fragments.
    (
        None,
        " ".join([*words(1, 80)[:44], generate_passage(8, 3000), *words(1, 80)[40:]]),
    ),
]


@pytest.mark.parametrize(
    "containment", [ContainmentConfig(), ContainmentConfig(index_bytes=4000)]
)
def test_handles_edge_case_rows_with_single_or_multiple_index_blocks(
    spark, containment
):
    docs = add_conflicting_columns(documents(spark, ROWS))
    benchmark_df = add_conflicting_columns(items(spark, BENCHMARK))
    leaks_df = find_leaks(docs, benchmark_df, containment)
    assert "Exchange" not in get_physical_plan(leaks_df)
    assert collect_sorted_rows(leaks_df) == [
        (None, None, 1.0),
        (5, 1, 0.8),
        (5, 1, 0.8),
        (6, 2, 1.0),
        (7, 1, 1.0),
    ]
    assert collect_sorted_rows(
        drop_leaks(docs, benchmark_df, containment)
    ) == collect_sorted_rows(docs.where("doc_id < 5"))


def test_empty_benchmark_keeps_all_documents(spark):
    docs = documents(spark, ROWS[:5])
    assert collect_sorted_rows(
        drop_leaks(docs, items(spark, []))
    ) == collect_sorted_rows(docs)
