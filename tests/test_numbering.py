"""Compare distributed numbering with window functions when one group holds half of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from askmill.operators import numbering, ranking
from tests.support import get_largest_task_share, collect_sorted_rows


def make_group_window():
    return Window.partitionBy("group").orderBy("order")


@pytest.fixture
def rows(spark, as_if_large):
    return spark.range(4000).select(
        F.xxhash64("id").alias("order"),
        F.when(F.col("id") % 2 == 0, 20).otherwise(F.col("id") % 41).alias("group"),
        (F.col("id") % 5 - 1).alias("value"),
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_index_is_independent_of_partitioning(rows, partitions):
    sort_keys = [F.desc("group"), "order"]
    indexed_df = numbering.with_index(rows.repartition(partitions), sort_keys, "n")
    row_number = F.row_number().over(Window.orderBy(sort_keys))
    assert collect_sorted_rows(indexed_df) == collect_sorted_rows(
        rows.withColumn("n", row_number)
    )


def test_each_series_is_numbered_independently(rows):
    series = F.when(F.col("value") > 0, F.col("value"))
    series_window = Window.partitionBy(series).orderBy("order")
    row_number = F.when(series.isNotNull(), F.row_number().over(series_window))
    indexed_df = numbering.with_index(rows, ["order"], "n", series)
    assert collect_sorted_rows(indexed_df) == collect_sorted_rows(
        rows.withColumn("n", row_number)
    )


def test_running_total_matches_window_sum(rows):
    totals_df = numbering.with_running_total(
        rows, ["group"], ["order"], F.col("value"), "total"
    )
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        rows.withColumn("total", F.sum("value").over(make_group_window()))
    )


def test_previous_value_matches_window_lag(rows):
    lagged_df = numbering.with_previous(
        rows, ["group"], "order", F.col("order"), "previous"
    )
    assert collect_sorted_rows(lagged_df) == collect_sorted_rows(
        rows.withColumn("previous", F.lag("order").over(make_group_window()))
    )


def test_large_group_is_numbered_across_multiple_tasks(rows):
    assert (
        get_largest_task_share(
            rows.withColumn("n", F.row_number().over(make_group_window()))
        )
        > 1 / 2
    )
    assert (
        get_largest_task_share(numbering.with_position(rows, ["group"], ["order"], "n"))
        < 2 / 5
    )


@pytest.mark.parametrize("n", [3, ranking.SMALL_TOP_N_THRESHOLD + 1])
def test_top_n_matches_row_number_for_small_and_large_n(rows, n):
    def get_expected_top_n(window):
        numbered_df = rows.withColumn("position", F.row_number().over(window))
        return numbered_df.where(F.col("position") <= n)

    assert collect_sorted_rows(
        ranking.top_n(rows, ["order"], n)
    ) == collect_sorted_rows(get_expected_top_n(Window.orderBy("order")))
    per_group_df = ranking.top_n_per_group(rows, ["group"], ["order"], n)
    assert collect_sorted_rows(per_group_df) == collect_sorted_rows(
        get_expected_top_n(make_group_window())
    )
