"""Declarative definitions of the fifteen forum lookups, run for a single call or a call log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askmill.functions.numbers import zero_if_null
from askmill.functions.text import text_key
from askmill.operators.associations import join_through
from askmill.operators.constraints import get_stored_ids
from askmill.operators.counts import count_by
from askmill.operators.frames import union_all
from askmill.operators.joins import bloom_filter_rows, lookup
from askmill.operators.sizes import materialize_for_size_estimate
from askmill.schema import FORUM_TABLES, STRING, parent_of
from askmill.sources.dataset import Tables
from askmill.sources.scratch import materialize_with_metrics


class ResultKind(Enum):
    """The kind of result a finder builds from the rows that match its arguments."""

    RECORD = auto()
    CHECKED_RECORD = auto()
    FIRST = auto()
    ALL = auto()
    FAR_ENDS = auto()
    COUNT = auto()


@dataclass(frozen=True)
class Finder:
    """An equality lookup, where ``arguments`` maps call columns to columns of ``table``.

    For ``FAR_ENDS``, ``table`` is an association table: ``far`` is the foreign key to follow, and
    ``label`` is the argument's output column name. For ``COUNT``, ``label`` names the count column.
    """

    table: str
    arguments: Mapping[str, str]
    returns: ResultKind
    far: str | None = None
    label: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.arguments.values())

    @property
    def far_table(self) -> str | None:
        return parent_of(self.table, self.far) if self.far else None

    @property
    def finds_one(self) -> bool:
        return self.returns in (
            ResultKind.RECORD,
            ResultKind.CHECKED_RECORD,
            ResultKind.FIRST,
        )


_BY_USER = {"user_id": "user_id"}
_BY_QUESTION = {"question_id": "question_id"}

FINDERS = {
    "user_by_id": Finder("users", {"user_id": "id"}, ResultKind.RECORD),
    "user_by_name": Finder(
        "users", {"fname": "fname", "lname": "lname"}, ResultKind.FIRST
    ),
    "question_by_id": Finder(
        "questions", {"question_id": "id"}, ResultKind.CHECKED_RECORD
    ),
    "question_by_title": Finder("questions", {"title": "title"}, ResultKind.FIRST),
    "questions_by_user": Finder("questions", _BY_USER, ResultKind.ALL),
    "follow_by_id": Finder("question_follows", {"follow_id": "id"}, ResultKind.RECORD),
    "followers_for_question": Finder(
        "question_follows",
        _BY_QUESTION,
        ResultKind.FAR_ENDS,
        "follower_id",
        "question_id",
    ),
    "followed_questions_for_user": Finder(
        "question_follows",
        {"user_id": "follower_id"},
        ResultKind.FAR_ENDS,
        "question_id",
        "follower_id",
    ),
    "reply_by_id": Finder("replies", {"reply_id": "id"}, ResultKind.RECORD),
    "replies_by_user": Finder("replies", _BY_USER, ResultKind.ALL),
    "replies_by_question": Finder("replies", _BY_QUESTION, ResultKind.ALL),
    "like_by_id": Finder("question_likes", {"like_id": "id"}, ResultKind.RECORD),
    "likers_for_question": Finder(
        "question_likes", _BY_QUESTION, ResultKind.FAR_ENDS, "user_id", "question_id"
    ),
    "liked_questions_for_user": Finder(
        "question_likes", _BY_USER, ResultKind.FAR_ENDS, "question_id", "liker_id"
    ),
    "num_likes_for_question": Finder(
        "question_likes", _BY_QUESTION, ResultKind.COUNT, label="num_likes"
    ),
}

_REQUEST = ("kind", "number", "text")


def first_matches(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group by ``columns`` and return each group's minimum ``id`` and ``num_matches``."""
    return table.groupBy(*columns).agg(
        F.min("id").alias("id"), F.count("*").alias("num_matches")
    )


def find(tables: Tables, name: str, *arguments: int | str | None) -> DataFrame:
    """Run a single finder call using predicate pushdown. A None argument matches no rows."""
    finder = FINDERS[name]
    matches = tables[finder.table]
    for column, argument in zip(finder.columns, arguments, strict=True):
        matches = matches.where(F.col(column) == F.lit(argument))
    match finder.returns:
        case ResultKind.CHECKED_RECORD:
            return _enforce_unique_ids(matches, finder.table)
        case ResultKind.FIRST:
            return matches.orderBy("id").limit(1)
        case ResultKind.FAR_ENDS:
            edges = matches.select(
                F.col("id").alias("_edge"), F.col(finder.far).alias("id")
            )
            edges = materialize_for_size_estimate(edges)
            targets = tables[finder.far_table]
            return lookup(
                edges, targets, "id", spread_by="_edge", whole_texts=True
            ).drop("_edge")
        case ResultKind.COUNT:
            return matches.agg(F.count("*").alias(finder.label))
    return matches


def run_finder(tables: Tables, name: str, call_log: DataFrame) -> DataFrame:
    """Run all calls to one finder in ``call_log``, which has the ``finder_calls`` schema.

    Single-record and count finders return results per ``call_id``. List finders return results
    once per distinct argument, since repeated calls would produce the same list.
    """
    finder = FINDERS[name]
    table = tables[finder.table]
    arguments = [
        F.col(argument).alias(column) for argument, column in finder.arguments.items()
    ]
    calls = materialize_for_size_estimate(
        call_log.where(call_log.finder == name).select("call_id", *arguments).distinct()
    )
    lookup_keys = calls.select(*finder.columns).distinct()
    match finder.returns:
        case ResultKind.ALL:
            joined = lookup(
                table, lookup_keys, finder.columns, "left_semi", spread_by="id"
            )
            return joined.select(*table.columns)
        case ResultKind.FAR_ENDS:
            source_key = finder.columns[0]
            targets = tables[finder.far_table]
            joined = join_through(
                lookup_keys.toDF("id"), table, source_key, finder.far, targets
            )
            return joined.withColumnRenamed("source_id", finder.label)
        case ResultKind.COUNT:
            counts = count_by(table, finder.columns[0], finder.label)
            joined = lookup(calls, counts, finder.columns, "left", spread_by="call_id")
            return joined.select(
                *calls.columns, zero_if_null(finder.label).alias(finder.label)
            )
        case ResultKind.CHECKED_RECORD:
            records = _enforce_unique_ids(
                table.join(lookup_keys, "id", "left_semi"), finder.table
            )
        case ResultKind.FIRST:
            records = first_matches(table, finder.columns).drop("num_matches")
            if set(table.columns) - set(records.columns):
                first_ids = records.join(lookup_keys, finder.columns, "left_semi")
                records = table.join(first_ids.select("id"), "id", "left_semi")
        case ResultKind.RECORD:
            records = table
    joined = lookup(
        calls, records, finder.columns, spread_by="call_id", whole_texts=True
    )
    return joined.select("call_id", *table.columns)


def count_results(tables: Tables, call_log: DataFrame) -> DataFrame:
    """Return ``call_id``, ``finder`` and ``num_results`` for each call in a multi-finder log.

    Each queried table is scanned once for all its finders, and matching rows are counted per
    request key. The calls are then joined to these counts in a single join, which avoids joining
    them to individual records. ``num_results`` is null for an unknown finder.
    """
    keys_by_finder = {
        name: _build_request_key(name, list(finder.arguments))
        for name, finder in FINDERS.items()
    }
    request_key = {
        field: F.coalesce(
            *[
                F.when(call_log.finder == name, keys_by_finder[name][field])
                for name in FINDERS
            ]
        )
        for field in _REQUEST
    }
    calls, metrics = materialize_with_metrics(
        call_log.withColumns(request_key)
        .select("call_id", "finder", *_REQUEST)
        .distinct(),
        kinds=F.collect_set("kind"),
    )
    names = [name for kind, name in enumerate(FINDERS) if kind in metrics["kinds"]]
    if not names:
        return calls.select(
            "call_id", "finder", F.lit(None).cast("bigint").alias("num_results")
        )
    counts = _count_results_per_request(tables, names, calls)
    joined = lookup(calls, counts, _REQUEST, "left", spread_by="call_id")
    num_results = F.when(F.col("kind").isNotNull(), zero_if_null("num_results"))
    return joined.select("call_id", "finder", num_results.alias("num_results"))


def _build_request_key(name: str, columns: Sequence[str]) -> dict[str, Column]:
    """Encode a finder and its argument ``columns`` in the join key format shared by all finders."""
    finder = FINDERS[name]
    number, text = F.col(columns[0]), F.lit("")
    if FORUM_TABLES[finder.table].types[finder.columns[0]] == STRING:
        # The length prefix prevents a collision between ("ab", "c") and ("a", "bc").
        encoded = F.concat(F.length(columns[0]).cast("string"), F.lit(":"), *columns)
        number = F.lit(0).cast("bigint")
        text = text_key(encoded)
    return dict(zip(_REQUEST, [F.lit(list(FINDERS).index(name)), number, text]))


def _count_results_per_request(
    tables: Tables, names: Sequence[str], calls: DataFrame
) -> DataFrame:
    """Count results per matched request in ``calls``. May include Bloom filter false positives."""
    entries_by_table: dict[str, list[Column]] = {}
    for name in names:
        entries_by_table.setdefault(FINDERS[name].table, []).append(
            _build_lookup_entry(name)
        )
    candidates = union_all(
        tables[table].select(F.col("id").alias("row"), F.inline(F.array(*entries)))
        for table, entries in entries_by_table.items()
    )
    matches = bloom_filter_rows(candidates, calls, _REQUEST)
    if target_tables := sorted({FINDERS[name].far_table for name in names} - {None}):
        stored_ids = get_stored_ids(tables, target_tables).withColumn(
            "known", F.lit(True)
        )
        matches = lookup(
            matches,
            stored_ids,
            ["target", "id"],
            "left",
            spread_by="row",
            exploded=True,
        )
        matches = matches.where(F.col("target").isNull() | F.col("known"))
    single_record_kinds = [
        kind for kind, finder in enumerate(FINDERS.values()) if finder.finds_one
    ]
    count = F.when(F.col("kind").isin(single_record_kinds), 1).otherwise(F.count("*"))
    return matches.groupBy(*_REQUEST).agg(count.alias("num_results"))


def _build_lookup_entry(name: str) -> Column:
    """Build a struct of a row's request key and the ``target`` table and ``id`` it references."""
    finder = FINDERS[name]
    fields = _build_request_key(name, finder.columns) | {
        "target": F.lit(finder.far_table).cast("string"),
        "id": F.col(finder.far) if finder.far else F.lit(None).cast("bigint"),
    }
    return F.struct(*[value.alias(field) for field, value in fields.items()])


def _enforce_unique_ids(records: DataFrame, table_name: str) -> DataFrame:
    """Return ``records`` with an assertion that fails the query on duplicate ids."""
    message = F.format_string(f"more than one row of {table_name} has id %d", "id")
    return (
        records.withColumn("_copies", F.count("*").over(Window.partitionBy("id")))
        .where(F.assert_true(F.col("_copies") == 1, message).isNull())
        .drop("_copies")
    )
