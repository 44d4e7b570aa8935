"""Convert raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the output of the previous one. All but the last preserve the input schema,
including any extra columns. ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from askmill.llm import decontamination, jaccard, quality, tokenization
from askmill.llm.byte_bpe import ByteBpe
from askmill.llm.jobs import SITE_COLUMNS, read_table
from askmill.llm.language import LanguageIdentifier
from askmill.sources.scratch import materialize_step


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a corpus language.

    The language identifier is trained on rows with a ``lang`` label and applied to all rows.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are classified as low quality by text and site."""
    classifier = quality.TextClassifier.fit(docs, read_table(spark, sf_dir, "labels"))
    return quality.filter_by_quality(docs, classifier, **SITE_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group.

    Documents are linked by a Jaccard similarity of at least 0.8 on five-word shingles. Identical
    rows are deduplicated too. Texts without words never match other documents.
    """
    return jaccard.keep_one_per_group(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles.

    Null and empty texts are kept.
    """
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for null text) and digests of the ids and decoded text."""
    return tokenization.round_trip(docs, ByteBpe.load())


STAGES = [
    ("language_id", filter_by_language),
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
    return docs
