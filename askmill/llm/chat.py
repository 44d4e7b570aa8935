"""Build training conversations from reply trees using only DataFrame operations.

Pointer-jumping self-joins propagate scores from the roots to the leaves, where branches are ranked.
The same ancestor tables then expand each selected leaf into its path. A tree of depth ``d`` takes
``log2(d)`` joins in each direction, and message text is shuffled only at the start and the end.
Very large conversations are numbered by range and written in parts, so no single task holds one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askmill.llm import chat_template
from askmill.operators.frames import union_all
from askmill.operators.joins import lookup
from askmill.operators.numbering import with_position
from askmill.operators.ranking import top_n_per_group
from askmill.sources.scratch import materialize, materialize_with_metrics


def to_reply_chains(turns: DataFrame, rows_per_task: int = 100_000) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply chains.

    Every row becomes a message, including duplicates. Ties on turn are broken by role and then by
    text, and null turns sort last. Other columns are ignored. A conversation with more than
    ``rows_per_task`` rows is sorted across multiple tasks, with the same result.
    """
    df = turns.select(
        "conv_id", "turn", "role", "text", F.struct("conv_id").alias("chain")
    )
    df, order_by = df.fillna("", ["role", "text"]), [
        F.asc_nulls_last("turn"),
        "role",
        "text",
    ]
    skewed_keys = df.groupBy("conv_id").count().where(F.col("count") > rows_per_task)
    numbered_dfs = []
    if not skewed_keys.isEmpty():
        skewed_keys = materialize(
            skewed_keys.select(F.struct("conv_id").alias("chain"))
        )
        skewed_df, df = (
            lookup(df, skewed_keys, "chain", how, spread_by=["turn", "text"])
            for how in ("left_semi", "left_anti")
        )
        numbered_dfs.append(with_position(skewed_df, ["chain"], order_by, "message_id"))
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order_by))
    numbered_dfs.append(df.withColumn("message_id", row_number.cast("bigint")))
    reply_cols = {
        "parent_id": F.nullif(F.col("message_id") - 1, F.lit(0)),
        "score": F.lit(0.0),
    }
    return union_all(numbered_dfs).drop("chain").withColumns(reply_cols)


def format_branches(
    messages: DataFrame,
    max_branches: int = 1,
    trained_role: str = "assistant",
    part_turns: int = 4096,
) -> DataFrame:
    """Format the top ``max_branches`` root-to-leaf paths of each conversation.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. The result has ``conv_id``, ``branch`` (1-based), ``leaf_id``,
    ``score``, ``formatted``, ``loss_spans``, ``part`` (1-based) and ``parts``. The spans give the
    ``start`` (0-based) and ``length``, in code points, of each message text from ``trained_role``.

    Each path produces one row, unless it has more than ``part_turns`` messages. Longer paths are
    split into parts, each with its own spans, whose texts concatenate to the full conversation.

    A branch's score is the mean of its message scores, ignoring null and NaN; unscored branches
    rank last. Ties go to the longer branch and then to the lower leaf id. A null role or text is
    treated as empty, and a null ``conv_id`` as a regular conversation. A message whose parent is
    null or missing is a root. Messages in or below a cycle are excluded. Rows are deduplicated by
    message id (including null), keeping the highest score. Invalid UTF-8 is replaced.
    """
    messages = materialize(_deduplicate_messages(messages))
    ancestor_tables, path_totals = _build_ancestor_tables(messages)
    parents = messages.select(F.col("up").alias("node")).distinct()
    leaves = path_totals.join(parents, "node", "left_anti").select(
        "node", "node.conv_id", "depth", F.try_divide("total", "scored").alias("score")
    )
    order_by = [F.desc_nulls_last("score"), F.desc("depth"), "node.message_id"]
    top_leaves = materialize(
        top_n_per_group(leaves, ["conv_id"], order_by, max_branches)
    )

    texts = messages.select("node", "role", "text")
    turns = lookup(
        _expand_leaf_paths(top_leaves, ancestor_tables),
        texts,
        "node",
        spread_by="leaf",
        whole_texts=True,
    )
    part_at_depth = F.ceil(F.col("depth") / part_turns)
    formatted = _format_turns(
        turns.withColumn("part", part_at_depth), trained_role
    ).hint("merge")
    parts = top_leaves.withColumnRenamed("node", "leaf").withColumn(
        "parts", part_at_depth
    )
    parts = parts.withColumn("part", F.explode(F.sequence(F.lit(1), "parts")))
    return formatted.join(parts, ["leaf", "part"]).select(
        "conv_id",
        F.col("position").alias("branch"),
        F.col("leaf.message_id").alias("leaf_id"),
        "score",
        "formatted",
        "loss_spans",
        "part",
        "parts",
    )


def _node_key(id_col: str) -> Column:
    """Build a message's join key. Wrapping the ids in a struct makes equality null-safe."""
    return F.struct("conv_id", F.col(id_col).alias("message_id"))


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    content = F.struct(
        F.nanvl(F.col("score").cast("double"), F.lit(None)).alias("score"),
        F.when(F.isnotnull("parent_id"), _node_key("parent_id")).alias("up"),
        *[
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        ],
    )
    deduplicated = messages.groupBy("conv_id", "message_id").agg(
        F.max(content).alias("content")
    )
    return deduplicated.select(_node_key("message_id").alias("node"), "content.*")


def _build_ancestor_tables(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return ancestor tables for distances 1, 2, 4, ... and each node's totals from the root."""
    sum_cols = {
        "depth": F.lit(1).cast("bigint"),
        "total": F.coalesce("score", F.lit(0.0)),
        "scored": F.isnotnull("score").cast("bigint"),
    }
    is_pending = F.isnotnull("up")
    state = messages.withColumns(sum_cols).select("node", "up", *sum_cols)
    ancestor_tables = []
    resolved = []
    while True:
        pending = state.where(is_pending)
        ancestor_tables.append(pending.select("node", "up"))
        ancestors = union_all([state, *resolved]).toDF(
            "up", "next", *[f"more_{name}" for name in sum_cols]
        )
        resolved.append(state.where(~is_pending))
        joined = lookup(pending, ancestors, "up", "left", spread_by="node").select(
            "node",
            F.col("next").alias("up"),
            *[
                (F.col(name) + F.zeroifnull(f"more_{name}")).alias(name)
                for name in sum_cols
            ],
        )
        state, metrics = materialize_with_metrics(
            joined, all=F.count("*"), open=F.count_if(is_pending)
        )
        # Each iteration resolves a node on every pending path, so no progress implies a cycle.
        if metrics["open"] in (0, metrics["all"]):
            return ancestor_tables, union_all([*resolved, state.where(~is_pending)])


def _expand_leaf_paths(
    leaves: DataFrame, ancestor_tables: list[DataFrame]
) -> DataFrame:
    """Expand each ``leaf`` into one row per ``node`` on its path, with a 1-based ``depth``."""
    paths = leaves.select(F.col("node").alias("leaf"), "node", "depth")
    for level, ancestor_table in enumerate(ancestor_tables):
        ancestors = lookup(paths, ancestor_table, "node", spread_by="leaf").select(
            "leaf",
            F.col("up").alias("node"),
            (F.col("depth") - 2**level).alias("depth"),
        )
        paths = paths.unionByName(materialize(ancestors))
    return paths


def _format_turns(turns: DataFrame, trained_role: str) -> DataFrame:
    rendered = turns.select(
        "leaf",
        "part",
        "depth",
        (F.col("role") == trained_role).alias("trained"),
        chat_template.heading(F.col("role")).alias("heading"),
        chat_template.escape_text(F.col("text")).alias("body"),
    ).withColumn("turn", F.concat("heading", "body", F.lit(chat_template.CLOSE)))
    part_window = Window.partitionBy("leaf", "part").orderBy("depth")
    running_window = part_window.rowsBetween(Window.unboundedPreceding, 0)
    start = (
        F.sum(F.length("turn")).over(running_window)
        - F.length("turn")
        + F.length("heading")
    )
    span = F.struct(start.cast("int").alias("start"), F.length("body").alias("length"))
    sorted_turns = F.sort_array(F.collect_list(F.struct("depth", "turn")))
    return (
        rendered.withColumn("span", F.when(F.col("trained"), span))
        .groupBy("leaf", "part")
        .agg(
            F.array_join(sorted_turns["turn"], "").alias("formatted"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )
