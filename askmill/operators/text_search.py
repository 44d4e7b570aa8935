"""Batch full-text search: all query terms must match, and matches are ranked by BM25."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.operators.counts import count_by
from askmill.operators.joins import bloom_filter_rows, lookup
from askmill.operators.ranking import top_n_per_group
from askmill.operators.tiles import Grid, numbered, parts_for
from askmill.sources.scratch import materialize, materialize_with_metrics

# Standard BM25 parameters: k1 (term frequency saturation) and b (length normalization).
_SATURATION, _LENGTH_EFFECT = 1.2, 0.75

# Scores that differ by more than this cannot be equal when rounded to six decimals.
_TIE_TOLERANCE = 2e-6


def search(items: DataFrame, queries: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` items for each ``query``, as ``position``, ``item`` and ``score``.

    Both DataFrames have a ``words`` column; a query's words must be distinct. Items are searched
    in shards using corpus-wide term statistics, and only each shard's top matches are shuffled.
    Scores are compared to six decimals, with ties broken by the lower item.
    """
    texts, corpus_stats = materialize_with_metrics(
        items.select("item", F.size("words").alias("length"), "words"),
        items=F.count("*"),
        different=F.count_distinct("item"),
        length=F.avg("length"),
        words=F.sum("length"),
    )
    if corpus_stats["different"] < corpus_stats["items"]:
        merged_words = F.flatten(F.collect_list("words")).alias("words")
        texts = texts.groupBy("item", "length").agg(merged_words)
    probes, query_stats = materialize_with_metrics(
        _build_probes(queries, texts, corpus_stats["items"]),
        words=F.sum(F.size("words")),
    )

    length_norm = (
        1
        - _LENGTH_EFFECT
        + _LENGTH_EFFECT * F.col("length") / F.lit(corpus_stats["length"])
    )
    texts = texts.where("item is not null and length > 0").withColumn(
        "length", length_norm
    )
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    grid = Grid(
        max(parts_for(corpus_stats["words"]), parallelism),
        parts_for(query_stats["words"]),
    )
    dtypes = dict(probes.dtypes + texts.dtypes)
    schema = f"query {dtypes['query']}, item {dtypes['item']}, score double"
    scored = grid.apply(
        texts, "item", probes, "query", partial(_search_shard, n=n), schema
    )
    top_matches = top_n_per_group(
        scored, ["query"], [F.round("score", 6).desc(), "item"], n
    )
    return top_matches.select("query", "position", "item", "score")


def _build_probes(queries: DataFrame, texts: DataFrame, num_items: int) -> DataFrame:
    """Return each query's ``words``, rarest first, with their IDF weights as ``rarities``.

    Queries containing a term that is not in the corpus are dropped.
    """

    def compute_idf(doc_freq: Column) -> Column:
        return F.log1p((num_items - doc_freq + 0.5) / (doc_freq + 0.5))

    query_terms = materialize(queries.select("query", F.explode("words").alias("word")))
    doc_terms = texts.select(F.explode(F.array_distinct("words")).alias("word"))
    doc_freqs = materialize(
        count_by(bloom_filter_rows(doc_terms, query_terms, "word"), "word", "holders")
    )
    terms = lookup(query_terms, doc_freqs, "word", "left", spread_by="query").fillna(
        {"holders": 0}
    )
    return (
        terms.groupBy("query")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "word"))).alias("terms"))
        .where(F.col("terms.holders")[0] > 0)
        .select("query", "terms.word", F.transform("terms.holders", compute_idf))
        .toDF("query", "words", "rarities")
    )


def _search_shard(texts: pa.Table, probes: pa.Table, n: int) -> pa.Table:
    texts = texts.sort_by("item")
    query_indices, doc_indices, scores = [], [], []
    for query_index, matches, match_scores in _iter_matches(texts, probes):
        top_indices = _top_candidate_indices(match_scores, n)
        query_indices += [query_index] * len(top_indices)
        doc_indices.append(matches[top_indices])
        scores.append(match_scores[top_indices])
    return pa.table(
        {
            "query": probes["query"].take(np.array(query_indices, np.int64)),
            "item": texts["item"].take(
                np.concatenate([np.empty(0, np.int64), *doc_indices])
            ),
            "score": np.concatenate([np.empty(0), *scores]),
        }
    )


def _iter_matches(
    texts: pa.Table, probes: pa.Table
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the query index, document indices and scores for each query that has matches.

    Only documents containing the query's rarest term are examined.
    """
    vocabulary = pc.unique(pc.list_flatten(probes["words"]))
    postings, weights = _build_postings(texts, vocabulary)
    query_indices, term_ids = numbered(probes["words"], vocabulary)
    offsets = query_indices.searchsorted(np.arange(len(probes) + 1))
    idfs = pc.list_flatten(probes["rarities"]).to_numpy()

    # The second term eliminates most documents, so queries that share it reuse one mask.
    second_terms = term_ids[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
    for second_term, query_group in groupby(
        np.argsort(second_terms).tolist(), second_terms.item
    ):
        has_second_term = np.zeros(len(texts), bool)
        has_second_term[postings[second_term]] = True
        for query_index in query_group:
            span = slice(offsets[query_index], offsets[query_index + 1])
            terms = term_ids[span].tolist()
            matches = postings[terms[0]]
            matches = matches[has_second_term[matches]]
            for term in terms[2:]:
                if not len(matches) or not len(postings[term]):
                    matches = matches[:0]
                    break
                nearest = postings[term].take(
                    postings[term].searchsorted(matches), mode="clip"
                )
                matches = matches[nearest == matches]
            if len(matches):
                term_weights = (
                    weights[term][postings[term].searchsorted(matches)]
                    for term in terms
                )
                yield query_index, matches, sum(
                    map(np.multiply, idfs[span], term_weights)
                )


def _build_postings(
    texts: pa.Table, vocabulary: pa.Array
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Build an inverted index: each term's sorted document indices and its BM25 TF weights."""
    doc_indices, term_ids = numbered(texts["words"], vocabulary)
    term_doc_keys, term_freqs = np.unique(
        term_ids * len(texts) + doc_indices, return_counts=True
    )
    term_ids, doc_indices = np.divmod(term_doc_keys, len(texts))
    weights = (
        (_SATURATION + 1)
        * term_freqs
        / (term_freqs + _SATURATION * texts["length"].to_numpy()[doc_indices])
    )
    offsets = term_ids.searchsorted(np.arange(1, len(vocabulary)))
    return np.split(doc_indices, offsets), np.split(weights, offsets)


def _top_candidate_indices(scores: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of all scores that could be in the top ``n`` after rounding."""
    if len(scores) <= n or n < 1:
        return np.arange(min(len(scores), n))
    candidates = np.flatnonzero(scores >= np.partition(scores, -n)[-n] - _TIE_TOLERANCE)
    candidates = candidates[scores[candidates].argsort(kind="stable")]
    tie_ranks = np.arange(len(candidates)) - scores[candidates].searchsorted(
        scores[candidates]
    )
    return candidates[tie_ranks < n]
