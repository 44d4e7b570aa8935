"""Validate jobs on the sample tables against SQL, the tokenizers library and held-out labels."""

import hashlib
import html
import os
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from askmill.llm import jobs, jobs_sql
from askmill.llm.byte_bpe import DEFAULT_FILE
from tests.support import assert_results_equal, read_rows, collect_sorted_rows

TABLES = ("documents", "labels", "benchmark", "embeddings", "conversations", "pages")


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def compute_held_out_accuracy(predictions, folder, table, column):
    labels = {row["doc_id"]: row[column] for row in read_rows(folder, table)}
    held_out = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    predicted = dict(collect_sorted_rows(predictions))
    assert len(predicted) == len(read_rows(folder, "documents"))
    return sum(predicted[doc_id] == labels[doc_id] for doc_id in held_out) / len(
        held_out
    )


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "benchmark_leaks", "nearest_vectors"]
)
def test_job_matches_reference_sql(spark, folder, name):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.register(table, pq.read_table(f"{folder}/{table}.parquet"))
        expected = conn.sql(getattr(jobs_sql, name.upper())).to_arrow_table()
    assert expected.num_rows
    assert_results_equal(getattr(jobs, name)(spark, folder), expected)


def test_quality_accuracy_on_held_out_labels(spark, folder):
    predictions = jobs.quality_scores(spark, folder).select("doc_id", "keep")
    assert compute_held_out_accuracy(predictions, folder, "labels", "quality") > 0.98


def test_language_accuracy_on_held_out_documents(spark, folder):
    result = jobs.language_predictions(spark, folder)
    predictions = result.select("doc_id", "lang_pred")
    assert compute_held_out_accuracy(predictions, folder, "documents", "lang") > 0.98
    for doc_id, held_out in collect_sorted_rows(result.select("doc_id", "held_out")):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)


def test_toxicity_accuracy_on_held_out_labels_without_leakage(spark, folder, tmp_path):
    scores = jobs.toxicity_scores(spark, folder)
    assert (
        compute_held_out_accuracy(
            scores.select("doc_id", "predicted"), folder, "labels", "toxic"
        )
        > 0.93
    )
    labels = jobs.read_table(spark, folder, "labels").withColumn(
        "held_out", jobs.is_held_out()
    )
    flipped_labels = labels.selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    assert collect_sorted_rows(
        jobs.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scores)


def test_license_findings_match_substring_search(spark, folder):
    license_names = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    assert dict(
        collect_sorted_rows(
            jobs.license_findings(spark, folder).select("doc_id", "licenses")
        )
    ) == {
        row["doc_id"]: [
            family for family, name in license_names.items() if name in row["text"]
        ]
        for row in read_rows(folder, "documents")
    }


def test_token_digests_match_reference_tokenizer_and_original_text(spark, folder):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    expected = []
    for row in read_rows(folder, "documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        digests = [
            hashlib.sha256(text.encode())
            for text in (",".join(map(str, ids)), row["text"])
        ]
        expected.append(
            (row["doc_id"], len(ids), *[digest.hexdigest() for digest in digests])
        )
    assert collect_sorted_rows(jobs.token_digests(spark, folder)) == sorted(expected)


def test_page_texts_extracts_article_blocks(spark, folder):
    expected = {}
    for row in read_rows(folder, "pages"):
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", row["html"], re.S)[1]
        )
        lines = [" ".join(html.unescape(block).split()) for block in blocks]
        expected[row["page_id"]] = "\n".join(filter(None, lines))
    assert (
        dict(
            collect_sorted_rows(
                jobs.page_texts(spark, folder).select("page_id", "text")
            )
        )
        == expected
    )


@pytest.mark.parametrize("name", jobs.__all__)
def test_job_returns_empty_result_for_empty_tables(spark, folder, tmp_path, name):
    for table in TABLES:
        schema = pq.read_schema(f"{folder}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert getattr(jobs, name)(spark, str(tmp_path)).collect() == []
