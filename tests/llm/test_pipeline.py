import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    replace_words,
    generate_prose,
    add_conflicting_columns,
    words,
)
from tests.support import create_bigint_df, collect_sorted_rows

BENCHMARK_ITEM = generate_prose(999, 30)
CLEAN_ROWS = [
    (i, generate_prose(i, 60 + i, lang), lang, "s")
    for i, lang in enumerate(["aa", "bb"] * 40)
]
CLEAN_ROWS += [
    (None, generate_prose(80, 50)),
    (81, generate_prose(81, 40_000), "aa", None),
]

# Rows that each of the first four stages must filter out.
BAD_ROWS_BY_STAGE = {
    "language_id": [
        (100, None),
        (101, ""),
        (102, "1 2 3", "aa"),
        (103, "совсем другой язык"),
    ],
    "quality": [
        (200 + i, " | ".join(words(200 + i, 50)), "aa", "s") for i in range(20)
    ],
    "near_duplicates": [
        CLEAN_ROWS[0],
        (300, CLEAN_ROWS[1][1]),
        (301, replace_words(CLEAN_ROWS[70][1], 0, 1), "aa"),
    ],
    "decontamination": [
        (400, f"{generate_prose(400, 900)} {BENCHMARK_ITEM}", "aa", "s")
    ],
}


@pytest.fixture
def folder(spark, tmp_path):
    label_rows = [(i, 1) for i in range(50)] + [(200 + i, 0) for i in range(12)]
    create_bigint_df(spark, label_rows, "doc_id", "quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark = documents(spark, [(1, BENCHMARK_ITEM)]).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_its_bad_rows_and_preserves_columns(spark, folder):
    def build_corpus(bad_rows):
        return add_conflicting_columns(
            documents(spark, sum(bad_rows.values(), CLEAN_ROWS))
        )

    docs = build_corpus(BAD_ROWS_BY_STAGE)
    remaining_bad_rows = dict(BAD_ROWS_BY_STAGE)
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        del remaining_bad_rows[name]
        assert docs.columns == build_corpus(remaining_bad_rows).columns
        assert collect_sorted_rows(docs) == collect_sorted_rows(
            build_corpus(remaining_bad_rows)
        ), name
    tokens = tokenize(spark, docs, folder).select("doc_id", "decoded_sha256")
    assert collect_sorted_rows(tokens) == collect_sorted_rows(
        docs.selectExpr("doc_id", "sha2(text, 256)")
    )


def test_returns_empty_table_when_all_documents_are_filtered_out(spark, folder):
    documents(spark, [(1, None), (2, "42")]).write.parquet(
        f"{folder}/documents.parquet"
    )
    tokens = corpus_pipeline.run(spark, folder)
    assert "token_ids" in tokens.columns and tokens.collect() == []
