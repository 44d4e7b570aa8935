"""Jobs that run each operator on a directory of tables stored as ``NAME.parquet``.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``, and ``labels`` has ``quality`` and
``toxic`` for a subset of them. The other tables are ``benchmark``, ``embeddings``,
``conversations`` and ``pages``. See each operator for how it handles nulls, ties and duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.llm import (
    chat,
    chat_audit,
    decontamination,
    jaccard,
    quality,
    search,
    tokenization,
)
from askmill.llm.blocking import SimilarityConfig
from askmill.llm.byte_bpe import ByteBpe
from askmill.llm.extraction import extract_main_text
from askmill.llm.language import LanguageIdentifier
from askmill.llm.licenses import LicenseScanner
from askmill.llm.toxicity import ToxicityScorer

__all__ = [
    "quality_scores",
    "language_predictions",
    "toxicity_scores",
    "near_duplicate_groups",
    "license_findings",
    "token_digests",
    "benchmark_leaks",
    "nearest_vectors",
    "chat_transcripts",
    "page_texts",
]

# Documents have no URL, so use source as a proxy for the host and language for the path.
SITE_COLUMNS = {"host": "source", "path": "lang"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the third of documents held out for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score the quality of every document from its text and its site's reputation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    classifier = quality.TextClassifier.fit(docs, labels.where(~is_held_out()))
    return quality.score_quality(docs, classifier, **SITE_COLUMNS, threshold=threshold)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, and flag those held out of training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageIdentifier.fit(docs.where(~is_held_out())).identify(docs)
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score", "rejected")


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document for toxicity, and flag those held out of training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = ToxicityScorer.fit(docs, labels.where(~is_held_out())).score(
        docs, threshold
    )
    return scores.select("doc_id", is_held_out(), "score", "predicted")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Group documents into connected components of near duplicates."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.find_duplicate_groups(docs, SimilarityConfig(width, threshold))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licence families that each document declares, with the span of each notice."""
    docs = read_table(spark, data_dir, "documents")
    return LicenseScanner.fit(docs).scan(docs)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and hash both results so that runs can be compared."""
    docs = read_table(spark, data_dir, "documents")
    return tokenization.round_trip(docs, ByteBpe.load(tokenizer_file)).drop("token_ids")


def benchmark_leaks(
    spark: SparkSession, data_dir: str, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """List the documents that contain benchmark items, with each item and its containment score."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    containment = decontamination.ContainmentConfig(width, threshold)
    return decontamination.find_leaks(docs, benchmark, containment)


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the top ``k`` matches for ids divisible by ``every``, on vectors quantized to 1/256."""
    vector = search.quantize("embedding", 256).alias("vector")
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return search.top_inner_products(
        embeddings, embeddings.where(F.col("vec_id") % every == 0), k
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation for training, with a loss mask over the assistant's messages."""
    return chat.format_branches(
        chat.to_reply_chains(read_table(spark, data_dir, "conversations"))
    )


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and hash the content parsed back, to verify a lossless round trip."""
    return chat_audit.compute_branch_digests(
        chat.format_branches(chat.to_reply_chains(turns))
    ).drop("branch")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing site boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
