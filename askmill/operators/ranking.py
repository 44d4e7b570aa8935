"""Global and per-group top-n rankings. Every ``order_by`` must have no ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askmill.operators.numbering import with_index, with_position

# Up to this n, each task computes a local top-n before the shuffle. Matches the default of
# spark.sql.optimizer.windowGroupLimitThreshold. A larger n uses a range-partitioned sort.
SMALL_TOP_N_THRESHOLD = 1000


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int | None) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``position``, or all if n is None or negative."""
    if n is None or n < 0:
        return with_index(df, order_by, "position")
    if n > SMALL_TOP_N_THRESHOLD:
        return with_index(df, order_by, "position").where(F.col("position") <= n)
    position = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(n).withColumn("position", position)


def sort_by_position(ranked: DataFrame, n: int | None) -> DataFrame:
    """Re-sort a top-n result after a join. For a small ``n``, a limit avoids a distributed sort."""
    ordered = ranked.orderBy("position")
    return (
        ordered.limit(n)
        if n is not None and 0 <= n <= SMALL_TOP_N_THRESHOLD
        else ordered
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``position``.

    Spark limits each group to ``n`` rows per task before the shuffle, so a large group causes no
    skew as long as ``df`` is not already partitioned by ``group_by``.
    """
    if n > SMALL_TOP_N_THRESHOLD:
        return with_position(df, group_by, order_by, "position").where(
            F.col("position") <= n
        )
    return (
        df.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )
        .where(F.col("position") <= n)
        .withColumn("position", F.col("position").cast("bigint"))
    )
