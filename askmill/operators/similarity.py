"""Exact top-N item similarity, using the Jaccard index of the items' user sets.

Counting shared users generates every pair of a user's items, which is quadratic for very active
users. Only *light* users are counted that way, at a bounded cost per row. The items of a *heavy*
user go into sorted posting lists, and each item scans a list only while an upper bound shows that
the remaining entries could still reach its top N. The bound is the positional filter of top-k set
similarity joins (Xiao, Wang, Lin and Shang, 2009). The remaining candidate pairs are scored once
each using bitmaps, 64 heavy users at a time. No users or items are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askmill.operators.counts import count_by
from askmill.operators.joins import lookup
from askmill.operators.numbering import with_index, with_position
from askmill.operators.ranking import top_n_per_group
from askmill.operators.sizes import estimate_num_tasks
from askmill.session import get_shuffle_partitions
from askmill.sources.scratch import materialize, materialize_with_metrics

# Maximum number of items for a light user. Affects performance only, never the result.
LIGHT_USER_ITEMS = 512

# Columns for each side of a pair: the item, its user count and its heavy-user count.
_ITEM = ("item", "size", "heavy")
_OTHER = ("other", "other_size", "other_heavy")
_PAIR = (*_ITEM, *_OTHER)


def find_most_similar(
    memberships: DataFrame, n: int, light_user_items: int = LIGHT_USER_ITEMS
) -> DataFrame:
    """Find the ``n`` most similar items for each item, given distinct ``(item, user)`` rows.

    Returns ``item``, ``position``, ``other``, the ``shared`` user count and ``similarity``. Ties
    are broken by the lower ``other``, and pairs with no shared users are omitted.
    """
    memberships = materialize(memberships)
    degrees = count_by(memberships, "user", "degree")
    flagged = lookup(memberships, degrees, "user", spread_by="item").select(
        "item", "user", "degree", (F.col("degree") > light_user_items).alias("is_heavy")
    )
    flagged, metrics = materialize_with_metrics(
        flagged,
        rows=F.count("*"),
        heavy_rows=F.count_if("is_heavy"),
        pairs=F.sum(F.when(~F.col("is_heavy"), (F.col("degree") - 1) / 2)),
    )
    item_sizes = flagged.groupBy("item").agg(
        F.count("*").alias("size"), F.count_if("is_heavy").alias("heavy")
    )
    with_sizes = lookup(flagged, item_sizes, "item", spread_by="user")

    pairs = _find_light_user_pairs(
        with_sizes.where(~F.col("is_heavy")), n, metrics["rows"], metrics["pairs"]
    )
    if metrics["heavy_rows"]:
        best = _with_heavy_users(materialize(pairs), with_sizes.where("is_heavy"), n)
    else:
        best = _top_pairs_per_item(pairs, n)
    return best.select("item", "position", "other", "shared", "similarity")


def _jaccard_similarity(shared: Column, other_size: Column | None = None) -> Column:
    other_size = F.col("other_size") if other_size is None else other_size
    return shared / (F.col("size") + other_size - shared)


def _top_pairs_per_item(pairs: DataFrame, n: int) -> DataFrame:
    scored = pairs.withColumn("similarity", _jaccard_similarity(F.col("shared")))
    return top_n_per_group(scored, ["item"], [F.desc("similarity"), "other"], n)


def _alias_as_other(rows: DataFrame, *extra_cols: str) -> DataFrame:
    return rows.select(
        *extra_cols, *[F.col(old).alias(new) for old, new in zip(_ITEM, _OTHER)]
    )


def _find_light_user_pairs(
    light_rows: DataFrame, n: int, num_rows: int, num_pairs: float | None
) -> DataFrame:
    """Return top-N candidate pairs, with their number of common light users as ``shared``.

    If two items share only one user, that user's smaller items are at least as similar, so the
    pair is a candidate only if its other item is among the user's ``n + 1`` smallest.

    Individual pairs are never shuffled. Each item receives an array of larger items from each of
    its users, and its task counts and prunes the pairs. The most popular items therefore get the
    shortest arrays.
    """
    spark = light_rows.sparkSession
    items_by_size = F.sort_array(F.collect_list(F.struct("size", "item", "heavy")))
    suffix_range = F.col("at") + 2, F.size("own")
    candidate_lists = (
        light_rows.select("user", *_ITEM)
        .repartition(estimate_num_tasks(spark, num_rows), "user")
        .groupBy("user")
        .agg(items_by_size.alias("own"))
        .select("own", F.posexplode("own").alias("at", "entry"))
        .where(F.col("at") + 1 < F.size("own"))
        .select(
            "at", "entry.*", *[F.slice(f"own.{name}", *suffix_range) for name in _ITEM]
        )
        .toDF("at", "size", "item", "heavy", *_OTHER)
    )
    is_small = F.col("at") <= n
    other_is_small = F.col("at") + F.col("step") < n
    pair_counts = (
        candidate_lists.repartition(estimate_num_tasks(spark, num_pairs), "item")
        .select(
            "at", *_ITEM, F.posexplode(F.arrays_zip(*_OTHER)).alias("step", "entry")
        )
        .select(
            *_ITEM,
            "entry.*",
            is_small.alias("small"),
            other_is_small.alias("other_small"),
        )
        .groupBy(*_PAIR)
        .agg(
            F.count("*").alias("shared"),
            *[F.max(c).alias(c) for c in ("small", "other_small")],
        )
    )
    columns = (*_PAIR, "other_small")
    swapped = [
        F.col(old).alias(new) for old, new in zip((*_OTHER, *_ITEM, "small"), columns)
    ]
    may_share_multiple = F.col("shared") + F.least("heavy", "other_heavy") > 1
    return (
        pair_counts.select(
            F.inline(F.array(F.struct(*columns), F.struct(*swapped))), "shared"
        )
        .where(may_share_multiple | F.col("other_small"))
        .drop("other_small")
    )


def _with_heavy_users(
    light_pairs: DataFrame, heavy_rows: DataFrame, n: int
) -> DataFrame:
    """Include heavy users in the top N: rescore known pairs, then add heavy-only pairs."""
    heavy_rows = materialize(
        with_position(heavy_rows, ["item"], [F.desc("degree"), "user"], "rank")
    )
    best = materialize(_top_pairs_per_item(light_pairs, n))
    bitmaps = _build_user_bitmaps(heavy_rows)

    max_overlap = F.least("heavy", "other_heavy")
    upper_bound = _jaccard_similarity(F.col("shared") + max_overlap)
    candidates = _with_cutoff(
        light_pairs.where(max_overlap > 0), best, n, spread_by="other"
    )
    best = _improve(best, candidates.where(upper_bound >= F.col("cutoff")), bitmaps, n)
    return _add_heavy_only_pairs(best, heavy_rows, bitmaps, n)


def _add_heavy_only_pairs(
    best: DataFrame, heavy_rows: DataFrame, bitmaps: DataFrame, n: int
) -> DataFrame:
    """Add the pairs that share only heavy users.

    Each item's heavy users are ranked, most active first. Two items' overlap is at most the lower
    of the two ranks of their last shared user. A posting list holds items of one user whose rank
    is at most the list's ``reach``, sorted by ascending size, so the bound decreases along it.
    """
    rounded_rank = F.greatest("rank", F.pow(2, F.ceil(F.log2("rank"))).cast("bigint"))
    rank_bucket = F.when(F.col("rank") <= 4, F.col("rank")).otherwise(rounded_rank)
    list_keys = ["user", "reach"]
    eligible = lookup(
        heavy_rows, _smallest_items_per_bitmap(bitmaps, n), "item", spread_by="user"
    )
    ranked = with_position(
        eligible.withColumn("reach", rank_bucket), list_keys, ["size", "item"], "slot"
    )
    postings = materialize(_alias_as_other(ranked, *list_keys, "slot"))

    def lookup_postings(probes: DataFrame, slot: Column) -> DataFrame:
        keyed_probes = probes.withColumn("slot", slot)
        return lookup(
            keyed_probes,
            postings,
            [*list_keys, "slot"],
            spread_by="item",
            exploded=True,
        )

    max_overlap = F.least("rank", "reach")
    upper_bound = _jaccard_similarity(
        max_overlap, F.greatest("other_size", max_overlap)
    )
    may_win_tie = (F.col("other_size") < max_overlap) | (
        F.col("other") < F.col("cutoff_other")
    )
    may_beat_cutoff = (upper_bound > F.col("cutoff")) | (
        (upper_bound == F.col("cutoff")) & may_win_tie
    )

    posting_lists = postings.where(F.col("slot") == 1).select(*list_keys)
    probes = lookup(
        heavy_rows.select(*_ITEM, "user", "rank"),
        posting_lists,
        "user",
        spread_by="item",
    )
    start, block_size = 1, n + 1
    while True:
        block_heads = _with_cutoff(
            lookup_postings(probes, F.lit(start).cast("bigint")),
            best,
            n,
            spread_by="user",
        )
        probes, metrics = materialize_with_metrics(
            block_heads.where(may_beat_cutoff).select(*probes.columns),
            remaining=F.count("*"),
        )
        if not metrics["remaining"]:
            return best
        block_slots = F.explode(
            F.sequence(F.lit(start).cast("bigint"), F.lit(start + block_size - 1))
        )
        # Use a fixed partition count, since a block yields far more pairs than there are probes.
        repartitioned = probes.repartition(
            get_shuffle_partitions(best.sparkSession), "item"
        )
        pairs = (
            lookup_postings(repartitioned, block_slots)
            .where(F.col("item") != F.col("other"))
            .select(*_PAIR)
        )
        best = _improve(best, pairs.withColumn("shared", F.lit(0)), bitmaps, n)
        start = start + block_size
        block_size = 4 * block_size


def _with_cutoff(rows: DataFrame, best: DataFrame, n: int, spread_by: str) -> DataFrame:
    """Add each item's nth best match as the cutoff to beat, or 0 if it has fewer than ``n``."""
    cutoffs = best.where(F.col("position") == n).select(
        "item",
        F.col("similarity").alias("cutoff"),
        F.col("other").alias("cutoff_other"),
    )
    return lookup(rows, cutoffs, "item", "left", spread_by=spread_by).fillna(
        {"cutoff": 0.0}
    )


def _build_user_bitmaps(heavy_rows: DataFrame) -> DataFrame:
    """Encode each item's heavy users as ``bits``, with one row per non-empty 64-bit ``word``."""
    users = with_index(
        heavy_rows.select("user", "degree").distinct(), [F.desc("degree"), "user"], "at"
    )
    bit_index = F.col("at") - 1
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    indexed = lookup(heavy_rows, users.drop("degree"), "user", spread_by="item")
    by_word = indexed.groupBy("item", "size", F.shiftright(bit_index, 6).alias("word"))
    return materialize(by_word.agg(F.bit_or(bit_mask).alias("bits")))


def _smallest_items_per_bitmap(bitmaps: DataFrame, n: int) -> DataFrame:
    """Keep the ``n + 1`` smallest items per bitmap; no others can qualify on heavy users alone."""
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), "word", "bits")) for seed in (1, 2)]
    fingerprints = bitmaps.groupBy("item", "size").agg(F.struct(*digests).alias("kind"))
    return top_n_per_group(fingerprints, ["kind"], ["size", "item"], n + 1).select(
        "item"
    )


def _improve(
    best: DataFrame, pairs: DataFrame, bitmaps: DataFrame, n: int
) -> DataFrame:
    """Add each pair's heavy-user overlap to ``shared`` and merge it into both items' top N."""
    original = F.struct(*_PAIR)
    swapped = F.struct(
        *[F.col(old).alias(new) for old, new in zip((*_OTHER, *_ITEM), _PAIR)]
    )
    is_canonical = F.array("heavy", "item") < F.array("other_heavy", "other")
    canonical = pairs.select(
        F.when(is_canonical, original).otherwise(swapped).alias("pair"), "shared"
    )
    distinct_pairs = materialize(canonical.select("pair.*", "shared").distinct())

    with_item_bits = lookup(
        distinct_pairs, bitmaps.drop("size"), "item", spread_by="other", exploded=True
    )
    other_bitmaps = bitmaps.select("item", "word", "bits").toDF(
        "other", "word", "other_bits"
    )
    joined = lookup(
        with_item_bits,
        other_bitmaps,
        ["other", "word"],
        spread_by="item",
        exploded=True,
    )
    heavy_overlap = F.sum(F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits"))))
    pair_counts = joined.groupBy(*_PAIR).agg(
        (F.max("shared") + heavy_overlap).alias("shared")
    )
    candidates = pair_counts.where("shared > 0").select(
        F.inline(F.array(original, swapped)), "shared"
    )
    merged = best.unionByName(_top_pairs_per_item(candidates, n))
    return materialize(
        _top_pairs_per_item(
            merged.groupBy(*_PAIR).agg(F.max("shared").alias("shared")), n
        )
    )
