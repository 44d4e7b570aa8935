"""Content digests of formatted conversations, used to audit a training set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.llm.chat_template import extract_masked_text, parse_turns

_BRANCH_KEYS = ("conv_id", "branch")


def compute_branch_digests(formatted: DataFrame) -> DataFrame:
    """Parse the output of ``format_branches`` and return one row of digests per ``branch``.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline.
    ``loss_sha256`` hashes the ``loss_chars`` characters in the loss mask, and ``formatted_chars``
    is the length including template markers. Parts are parsed independently, but SHA-256 digests
    cannot be combined, so the content of a multi-part branch must fit in a single value.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed = formatted.withColumn("turns", parse_turns("formatted")).withColumns(
        {
            "n_turns": F.size("turns").cast("bigint"),
            "formatted_chars": F.length("formatted").cast("bigint"),
            "lines": F.array_join(lines, ""),
            "masked": extract_masked_text("formatted", "loss_spans"),
        }
    )
    sum_cols = [F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")]
    grouped_parts = parsed.where(F.col("parts") > 1).groupBy(*_BRANCH_KEYS)
    merged = grouped_parts.agg(
        *sum_cols, _concat_in_order("lines"), _concat_in_order("masked")
    )
    branches = parsed.where(F.col("parts") == 1).select(*merged.columns).union(merged)
    return branches.select(
        *_BRANCH_KEYS,
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("masked").cast("bigint").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _concat_in_order(col_name: str) -> Column:
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", col_name)))
    return F.array_join(sorted_parts[col_name], "").alias(col_name)
