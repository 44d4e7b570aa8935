"""Exact Jaccard similarity join of documents on word n-grams, using count-vector R-trees.

Documents with identical shingle sets form an equivalence class, and only one representative per
class is joined. ``blocking`` groups candidate sets into blocks. Each block is split into task-sized
pages, where ``count_tree`` indexes the sets, prunes by overlap bounds and verifies candidate pairs.

All functions here treat a document as a row with ``doc_id`` and ``text``, and use the full text.
A document shorter than the shingle width has a single shingle of all its words. One with null text
or no words has an empty set and matches nothing. The threshold is inclusive. Rows with the same id
but different text are distinct documents, and null ids sort last. Shingles are compared by 64-bit
hashes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.llm import blocking
from askmill.llm.batches import apply_to_groups, sanitize_text
from askmill.llm.blocking import SimilarityConfig
from askmill.llm.components import label_components
from askmill.llm.count_tree import find_similar_set_pairs
from askmill.llm.rows import fetch_by_key, pack_columns
from askmill.operators.joins import lookup
from askmill.sources.scratch import materialize, materialize_with_metrics

# Target number of shingles per page, and approximate maximum number of sets per page.
PAGE_SHINGLES = 400_000
PAGE_SETS = 1000

_TILE = ["block", "page", "other_page"]
_LINK = "source bigint, target bigint, shared bigint, united bigint"


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for every row.

    Each group is a connected component of the similarity graph, identified by its smallest
    ``doc_id``. Duplicate rows are preserved, and other columns are ignored.
    """
    join = _SimilarityJoin(docs, similarity)
    components = join.components().select("digest", "component_id", "component_size")
    rows = lookup(join.rows, components, "digest", spread_by="row_id")
    return rows.select(
        "doc_id", F.col("size").alias("n_shingles"), *components.columns[1:]
    )


def keep_one_per_group(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop exact and near duplicates, keeping the full row with the smallest id per component."""
    canonical_keys = (
        _SimilarityJoin(docs, similarity).components().where("is_first").select("key")
    )
    return fetch_by_key(docs, materialize(canonical_keys), pack_columns(docs)).select(
        "value.*"
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of equivalence classes, and the ``class_id`` of every ``doc_id``.

    A class is identified by its smallest id. Pairs have ``left_id``, ``right_id`` and
    ``similarity``. The pair count is quadratic in the size of a near-duplicate group;
    ``find_duplicate_groups`` avoids that cost.
    """
    join = _SimilarityJoin(docs, similarity)
    tiles = _build_tiles(join.members.withColumn("loose", F.lit(True)))
    edges = edges_with_ids = materialize(join.links(tiles).distinct())
    for endpoint, opposite in (("source", "target"), ("target", "source")):
        ids = join.sets.select("set_id", "doc_id").toDF(endpoint, f"{endpoint}_id")
        edges_with_ids = lookup(
            edges_with_ids, ids, endpoint, spread_by=opposite, skew_of=edges
        )
    ids = F.array_sort(F.array("source_id", "target_id"))
    pairs = edges_with_ids.select(ids[0], ids[1], F.col("shared") / F.col("united"))
    classes = join.sets.select("digest", F.col("doc_id").alias("class_id"))
    members = lookup(join.rows, classes, "digest", spread_by="row_id")
    return pairs.toDF("left_id", "right_id", "similarity"), members.select(
        "doc_id", "class_id"
    )


class _SimilarityJoin:
    """Materialized intermediates shared by all outputs: rows, distinct sets, blocks and texts."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        self.similarity = similarity
        profiles = blocking.build_profiles(docs, similarity)
        # Empty sets match nothing, so each such document gets its own equivalence class.
        digest = F.when(F.col("size") > 0, F.col("digest")).otherwise(F.col("key"))
        self.rows = profiles.drop("head").withColumn("digest", digest)
        classes = self.rows.groupBy("digest", "size", "spare").agg(
            _canonical_document(F.col("row_id").alias("set_id")),
            F.count("*").alias("copies"),
        )
        self.sets = materialize(
            classes.select("digest", "size", "spare", "copies", "first.*")
        )
        self.members = blocking.blocks(profiles, self.sets)
        candidates = self.sets.join(
            self.members.select("set_id").distinct(), "set_id", "left_semi"
        )
        texts = fetch_by_key(
            docs, materialize(candidates.select("key", "set_id")), sanitize_text("text")
        )
        self.texts = materialize(texts.select("set_id", F.col("value").alias("text")))

    def links(self, tiles: DataFrame) -> DataFrame:
        """Return each tile's edges, or only those that merge components if ``label`` is present."""
        with_texts = lookup(
            tiles, self.texts, "set_id", "left", spread_by=_TILE, whole_texts=True
        )
        return apply_to_groups(
            with_texts.groupBy(*_TILE), partial(_join_tile, self.similarity), _LINK
        )

    def components(self) -> DataFrame:
        """Return the sets with ``component_id``, ``component_size`` and an ``is_first`` flag."""
        sets = materialize(_with_component_labels(self.sets, self._labels()))
        groups = sets.groupBy("label").agg(
            _canonical_document(), F.sum("copies").alias("component_size")
        )
        return lookup(sets, groups, "label", spread_by="set_id").withColumns(
            {
                "component_id": F.col("first.doc_id"),
                "is_first": F.col("key") == F.col("first.key"),
            }
        )

    def _labels(self) -> DataFrame:
        """Label connected components without comparing every pair of pages in a large block.

        The first pass joins each page with itself and the block's most representative set. Sets
        connected to that representative need no further edges among themselves, so the second
        pass compares only the remaining sets against all other pages.
        """
        page_counts = self.members.groupBy("block").agg(
            _count_pages(F.lit(True)).alias("pages")
        )
        large_blocks, metrics = materialize_with_metrics(
            page_counts.where("pages > 1"), blocks=F.count("*")
        )
        members = lookup(
            self.members, large_blocks, "block", "left", spread_by="set_id"
        )
        num_pages = F.coalesce("pages", F.lit(1))
        centre_pages = F.when(
            F.col("set_id") == F.col("block"), F.sequence(F.lit(0), num_pages - 1)
        )
        page = F.explode(
            centre_pages.otherwise(F.array(_assign_page(num_pages)))
        ).alias("page")
        tiles = members.select("block", "set_id", page, F.col("set_id").alias("label"))
        tiles = materialize(tiles.withColumn("other_page", F.col("page")))
        labels = label_components(self.links(tiles))
        if not metrics["blocks"]:
            return labels

        members = materialize(
            _with_component_labels(members.where("pages > 1").drop("pages"), labels)
        )
        centres = members.where("set_id = block").select(
            "block", F.col("label").alias("centre")
        )
        members = lookup(members, centres, "block", spread_by="set_id")
        tiles = _build_tiles(
            members.withColumn("loose", F.col("label") != F.col("centre"))
        )
        if tiles.isEmpty():
            return labels
        return label_components(
            self.links(tiles).select("source", "target").union(labels)
        )


def _canonical_document(*extra_cols: Column) -> Column:
    """Select the document with the smallest id in a group, breaking ties by smallest key."""
    return F.min(
        F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "key", *extra_cols)
    ).alias("first")


def _with_component_labels(sets: DataFrame, labels: DataFrame) -> DataFrame:
    joined = sets.join(labels.toDF("set_id", "label"), "set_id", "left")
    return joined.withColumn("label", F.coalesce("label", "set_id"))


def _count_pages(condition: Column) -> Column:
    """Count the pages needed for the block members that satisfy ``condition``."""
    weight = F.greatest("size", F.lit(PAGE_SHINGLES // PAGE_SETS))
    return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / PAGE_SHINGLES)


def _assign_page(count: Column) -> Column:
    return F.pmod(F.xxhash64("block", "set_id"), count)


def _build_tiles(members: DataFrame) -> DataFrame:
    """Pair each page of a block's ``loose`` members with itself and all the block's other pages."""
    is_loose = F.col("loose")
    loose_pages = F.col("loose_pages")
    settled_pages = F.col("settled_pages")
    page_counts = members.groupBy("block").agg(
        _count_pages(is_loose).alias("loose_pages"),
        _count_pages(~is_loose).alias("settled_pages"),
    )
    own_page = F.when(is_loose, _assign_page(loose_pages)).otherwise(
        loose_pages + _assign_page(settled_pages)
    )
    partner_pages = F.sequence(
        F.lit(0),
        F.when(is_loose, loose_pages + settled_pages).otherwise(loose_pages) - 1,
    )
    paired = lookup(
        members, page_counts.where(loose_pages > 0), "block", spread_by="set_id"
    ).select(
        *members.columns,
        own_page.alias("own"),
        F.explode(partner_pages).alias("partner"),
    )
    tile_cols = {
        "page": F.least("own", "partner"),
        "other_page": F.greatest("own", "partner"),
    }
    return materialize(
        paired.withColumns(tile_cols).drop("own", "partner", "loose", "centre", "size")
    )


def _join_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("set_id")
    sets = similarity.shingles(tile["text"].combine_chunks()).distinct()
    labels = tile["label"].to_numpy() if "label" in tile.column_names else None
    pairs = np.array(
        list(find_similar_set_pairs(sets, similarity.ratio, labels)), np.int64
    ).reshape(-1, 4)
    ids = tile["set_id"].to_numpy()[pairs[:, :2]]
    return pa.table(
        [*ids.T, *pairs[:, 2:].T], names=["source", "target", "shared", "united"]
    )
