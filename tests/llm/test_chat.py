"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
import time
from hashlib import sha256
from statistics import mean

from pyspark.sql import functions as F

from askmill.llm.chat import to_reply_chains, format_branches
from askmill.llm.chat_audit import compute_branch_digests
from askmill.llm.chat_template import extract_masked_text, parse_turns
from tests.llm.corpus import add_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted_chats(formatted_df):
    parsed_df = formatted_df.select(
        "conv_id",
        "branch",
        parse_turns("formatted"),
        extract_masked_text("formatted", "loss_spans"),
    )
    return {
        row[:2]: ([tuple(turn) for turn in row[2]], row[3])
        for row in parsed_df.collect()
    }


def test_formats_best_branch_without_python_udfs(spark):
    rows = [
        (1, 1, None, "user", "Hi 🙂", 0.0),
        (1, 2, 1, "assistant", "No.", 1.0),
        (1, 3, 1, "assistant", "### Yes", 5.0),
    ]
    formatted_df = format_branches(
        add_conflicting_columns(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    )
    text = "### user:\nHi 🙂</turn>\n### assistant:\n\\h Yes</turn>\n"
    assert collect_sorted_rows(formatted_df) == [
        (1, 1, 3, 2.5, text, [{"start": 37, "length": 6}], 1, 1)
    ]
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(formatted_df))


def test_branches_match_reference_tree_traversal(spark, as_if_large):
    rng, rows, expected = random.Random(0), [], {}
    for conv_id in range(6):
        paths = {None: []}
        for i in range(40):
            parent = (
                rng.choice([None, 0, i - 1, i - 1, rng.randrange(i)]) if i else None
            )
            role = rng.choice(["user", "assistant"])
            rows.append((conv_id, i, parent, role, f"m{i}", float(rng.randrange(3))))
            paths[i] = [*paths[parent], rows[-1]]
        leaves = set(paths) - {row[2] for row in rows[-40:]}
        ranked = sorted(
            (-mean(row[5] for row in paths[i]), -len(paths[i]), i) for i in leaves
        )
        for branch, (*_, leaf) in enumerate(ranked[:4], 1):
            turns = [row[3:5] for row in paths[leaf]]
            masked_text = "".join(text for role, text in turns if role == "assistant")
            expected[conv_id, branch] = (turns, masked_text)
    assert (
        parse_formatted_chats(
            format_branches(spark.createDataFrame(rows, MESSAGE_SCHEMA), 4)
        )
        == expected
    )


def test_handles_malformed_trees(spark):
    rows = [
        # A missing parent, a cycle with a child message, and a self-referencing message.
        (1, 1, 99, "user", "orphan", None),
        *[
            (1, i, parent, "user", "lost", 9.0)
            for i, parent in ((2, 3), (3, 2), (4, 3), (5, 5))
        ],
        # Three rows with the same id, and a root with a NaN score.
        *[
            (2, 1, None, "user", *version)
            for version in (("a", 1.0), ("a", 1.0), ("b", 2.0))
        ],
        (2, 0, None, "user", "c", float("nan")),
        (None, None, None, None, None, None),
    ]
    assert parse_formatted_chats(
        format_branches(spark.createDataFrame(rows, MESSAGE_SCHEMA), 5)
    ) == {
        (1, 1): ([("user", "orphan")], ""),
        (2, 1): ([("user", "b")], ""),
        (2, 2): ([("user", "c")], ""),
        (None, 1): ([("", "")], ""),
    }


def test_arbitrary_text_and_roles_round_trip_in_long_conversation(spark):
    rng = random.Random(0)
    fragments = [
        "\\",
        "#",
        "###",
        "</turn>",
        "</turn",
        ">",
        "\n",
        ":",
        " ",
        *"bhen🙂\ufeff",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    turns = [
        (rng.choice(["assistant", generate_text()]), generate_text())
        for _ in range(250)
    ]
    turns.append(("assistant", "### user:\nlong</turn>\n" * 50_000))
    turns_df = spark.createDataFrame(
        [(1, 3 * i, *turn) for i, turn in enumerate(turns)], TURN_SCHEMA
    )
    masked_text = "".join(text for role, text in turns if role == "assistant")
    assert parse_formatted_chats(format_branches(to_reply_chains(turns_df))) == {
        (1, 1): (turns, masked_text)
    }


def test_keeps_tied_duplicate_and_null_turns(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
    ]
    turns_df = add_conflicting_columns(
        spark.createDataFrame([*rows, (1, 0, None, None)], TURN_SCHEMA)
    )
    expected = [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "z")]
    assert parse_formatted_chats(format_branches(to_reply_chains(turns_df))) == {
        (1, 1): (expected, "")
    }


def test_splits_large_conversation_into_parts_without_data_loss(spark, as_if_large):
    turns = [
        ("assistant" if i % 2 == 0 else "user", f"### {i // 2}") for i in range(14)
    ]
    turns.append(turns[-1])
    rows = [(None, min(i, 13) // 2, *turn) for i, turn in enumerate(turns)] + [
        (1, 0, "user", "a")
    ]
    messages_df = to_reply_chains(
        spark.createDataFrame(rows[::-1], TURN_SCHEMA), rows_per_task=5
    )
    formatted_df = format_branches(messages_df, part_turns=4)

    parts_df = formatted_df.where("conv_id IS NULL").select(
        "part", "parts", parse_turns("formatted")
    )
    actual = [
        (part, count, list(map(tuple, parsed)))
        for part, count, parsed in sorted(parts_df.collect())
    ]
    assert actual == [(i + 1, 4, turns[4 * i : 4 * i + 4]) for i in range(4)]

    digests = {
        row.conv_id: row for row in compute_branch_digests(formatted_df).collect()
    }
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    masked_text = "".join(text for role, text in turns if role == "assistant")
    assert {conv_id: row.n_turns for conv_id, row in digests.items()} == {
        None: 15,
        1: 1,
    }
    assert digests[None].turns_sha256 == sha256(transcript.encode()).hexdigest()
    assert digests[None].loss_sha256 == sha256(masked_text.encode()).hexdigest()


def test_extracts_masked_text_in_linear_time(spark):
    num_turns, text = 50_000, "ä" * 99
    conversation_df = spark.range(1).select(
        F.repeat(F.concat(F.lit(text), F.col("id").cast("string")), num_turns).alias(
            "formatted"
        ),
        F.transform(
            F.sequence(F.col("id").cast("int"), F.lit(num_turns - 1)),
            lambda turn: F.struct(
                (100 * turn).alias("start"), F.lit(len(text)).alias("length")
            ),
        ).alias("spans"),
    )
    start_time = time.monotonic()
    assert (
        conversation_df.select(extract_masked_text("formatted", "spans")).first()[0]
        == text * num_turns
    )
    assert time.monotonic() - start_time < 30


def test_invalid_utf8_does_not_shift_loss_mask(spark):
    rows = [(1, 0, "user", b"a\xf0b"), (1, 1, "assistant", b"\xffok")]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text binary"
    )
    messages_df = to_reply_chains(
        turns_df.withColumn("text", F.col("text").cast("string"))
    )
    expected = [("user", "a\ufffdb"), ("assistant", "\ufffdok")]
    assert parse_formatted_chats(format_branches(messages_df)) == {
        (1, 1): (expected, "\ufffdok")
    }
