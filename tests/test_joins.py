"""Test that skew-aware joins match plain joins and distribute hot keys across tasks."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from askmill.operators.joins import Salting, bloom_filter_rows, lookup, repeated_lookup
from tests.support import (
    get_largest_task_share,
    get_physical_plan,
    collect_sorted_rows,
    override_settings,
)

JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and a third a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(6000).withColumn("key", key)


@pytest.fixture
def table(spark):
    return spark.range(1, 60_000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_join_matches_plain_join(rows, table, as_if_large, how):
    joined_df = lookup(rows, table, "key", how, spread_by="id")
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(table, "key", how)
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_small_input_prefilters_large_table_before_shuffle(spark, rows, table, how):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        joined_df = lookup(rows, table, "key", how, spread_by="id")
        assert "BroadcastHashJoin" in get_physical_plan(
            joined_df
        ) and "_salt" not in get_physical_plan(joined_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            rows.join(table, "key", how)
        )


def test_small_lookup_table_is_broadcast(rows, table):
    assert "hashpartitioning" not in get_physical_plan(
        lookup(rows, table, "key", "left", spread_by="id")
    )


def test_exploded_rows_are_not_broadcast(spark, table):
    exploded_df = spark.range(3).withColumn(
        "key", F.explode(F.sequence(F.lit(1), F.lit(50)))
    )
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        joined_df = lookup(exploded_df, table, "key", spread_by="id", exploded=True)
        assert "Broadcast" not in get_physical_plan(joined_df)


def test_hot_and_null_keys_are_distributed_across_tasks(rows, table, as_if_large):
    assert get_largest_task_share(rows.join(table, "key", "left")) > 1 / 3
    assert (
        get_largest_task_share(lookup(rows, table, "key", "left", spread_by="id"))
        < 1 / 4
    )


def test_only_hot_keys_are_salted(rows, as_if_large):
    assert Salting.measure(rows, ["key"]).pieces.count() == 2


def test_uniformly_distributed_keys_are_not_salted(table, as_if_large):
    assert Salting.measure(table, ["key"]).pieces is None


def test_skew_statistics_are_cached_until_table_grows(
    spark, rows, tmp_path, as_if_large
):
    path = str(tmp_path / "rows")
    df_class = type(rows)

    def count_collect_calls():
        with mock.patch.object(
            df_class, "collect", autospec=True, side_effect=df_class.collect
        ) as collect_spy:
            assert Salting.measure(spark.read.parquet(path), ["key"]).pieces is not None
        return collect_spy.call_count

    rows.write.parquet(path)
    assert [count_collect_calls(), count_collect_calls()] == [1, 0]
    rows.write.parquet(path, mode="append")
    assert count_collect_calls() == 1


def test_int_and_bigint_join_keys_match(rows, table, as_if_large):
    int_key_df = rows.withColumn("key", F.col("key").cast("int"))
    joined_df = lookup(int_key_df, table, "key", spread_by="id")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        int_key_df.join(table, "key")
    )


def test_lookup_table_allows_duplicate_keys(rows, table, as_if_large):
    duplicated_df = table.union(table)
    assert collect_sorted_rows(
        lookup(rows, duplicated_df, "key", spread_by="id")
    ) == collect_sorted_rows(rows.join(duplicated_df, "key"))


def test_repeated_lookup_matches_plain_join(rows, table, as_if_large):
    with repeated_lookup(rows, "key", spread_by="id") as join_with:
        for lookup_df in (table, table.where("key < 100")):
            assert collect_sorted_rows(join_with(lookup_df)) == collect_sorted_rows(
                rows.join(lookup_df, "key")
            )


def test_repeated_lookup_with_small_table_runs_in_parallel(rows, table):
    with repeated_lookup(rows, "key", spread_by="id") as join_with:
        assert get_largest_task_share(join_with(table.orderBy("key").limit(9))) < 1


def test_fixed_size_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr("askmill.operators.joins.FILTER_WORDS", 100)
    keys_df = spark.range(-5000, 5000, 20)
    filtered_rows = set(
        collect_sorted_rows(bloom_filter_rows(spark.range(-5000, 5000), keys_df, "id"))
    )
    assert (
        set(collect_sorted_rows(keys_df)) <= filtered_rows and len(filtered_rows) < 800
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_join_parallelism_scales_with_row_count(
    spark, table, as_if_large, monkeypatch, how
):
    monkeypatch.setattr("askmill.operators.sizes.ROWS_PER_TASK", 40)
    input_df = spark.range(6000).withColumn("key", F.col("id"))
    joined_df = lookup(input_df, table, "key", how, spread_by="id")
    assert get_largest_task_share(joined_df) < 1 / 40
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        input_df.join(table, "key", how)
    )
