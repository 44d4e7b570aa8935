"""Table schemas: columns, not-null constraints and foreign keys.

Parquet does not enforce these rules, so all readers, validators and writers take them from here.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

BIGINT = "bigint"
STRING = "string"
TIMESTAMP = "timestamp"


@dataclass(frozen=True)
class Table:
    """A table's ordered column types and nullable columns. The first column is the key."""

    types: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return self.columns[1:]

    @property
    def required(self) -> list[str]:
        """The columns required on insert. Excludes the key, which can be generated."""
        return [column for column in self.values if column not in self.optional]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``table.column`` to ``parent.id``. Not enforced on write."""

    table: str
    column: str
    parent: str


FORUM_TABLES = {
    "users": Table({"id": BIGINT, "fname": STRING, "lname": STRING}),
    "questions": Table(
        {"id": BIGINT, "title": STRING, "body": STRING, "user_id": BIGINT}
    ),
    "question_follows": Table(
        {"id": BIGINT, "question_id": BIGINT, "follower_id": BIGINT}
    ),
    "replies": Table(
        {
            "id": BIGINT,
            "question_id": BIGINT,
            "reply_id": BIGINT,
            "user_id": BIGINT,
            "body": STRING,
        },
        optional=("reply_id",),
    ),
    "question_likes": Table({"id": BIGINT, "question_id": BIGINT, "user_id": BIGINT}),
}

SCHOOL_TABLES = {
    "departments": Table({"id": BIGINT, "name": STRING}),
    "professors": Table(
        {
            "id": BIGINT,
            "first_name": STRING,
            "last_name": STRING,
            "department_id": BIGINT,
        }
    ),
}

STORED_TABLES = FORUM_TABLES | SCHOOL_TABLES

FOREIGN_KEYS = (
    ForeignKey("questions", "user_id", "users"),
    ForeignKey("question_follows", "question_id", "questions"),
    ForeignKey("question_follows", "follower_id", "users"),
    ForeignKey("replies", "question_id", "questions"),
    ForeignKey("replies", "reply_id", "replies"),
    ForeignKey("replies", "user_id", "users"),
    ForeignKey("question_likes", "question_id", "questions"),
    ForeignKey("question_likes", "user_id", "users"),
    ForeignKey("professors", "department_id", "departments"),
)

# Soft character limit for names and titles. Longer values are stored without truncation.
MAX_SHORT_TEXT_LENGTH = 255
SHORT_TEXT_COLUMNS = {
    "users": ("fname", "lname"),
    "questions": ("title",),
    "departments": ("name",),
    "professors": ("first_name", "last_name"),
}


def _define_log_table(required: Mapping[str, str], **optional: str) -> Table:
    return Table({**required, **optional}, optional=tuple(optional))


# Logs of write and lookup requests. The key defines the request order, and rows that share a key
# are duplicates of the same request.
INPUT_TABLES = {
    "import_rows": _define_log_table(
        {"seq": BIGINT, "target": STRING},
        first_name=STRING,
        last_name=STRING,
        title=STRING,
        body=STRING,
        parent_body=STRING,
        department_name=STRING,
    ),
    "user_saves": _define_log_table(
        {"seq": BIGINT}, id=BIGINT, fname=STRING, lname=STRING
    ),
    "school_creates": _define_log_table(
        {"seq": BIGINT, "target": STRING},
        id=BIGINT,
        name=STRING,
        first_name=STRING,
        last_name=STRING,
        department_id=BIGINT,
    ),
    "raw_records": _define_log_table(
        {"seq": BIGINT}, sent_at=TIMESTAMP, target=STRING, attributes=STRING
    ),
    "finder_calls": _define_log_table(
        {"call_id": BIGINT, "finder": STRING},
        called_at=TIMESTAMP,
        user_id=BIGINT,
        question_id=BIGINT,
        reply_id=BIGINT,
        follow_id=BIGINT,
        like_id=BIGINT,
        fname=STRING,
        lname=STRING,
        title=STRING,
    ),
}

TABLES = STORED_TABLES | INPUT_TABLES

# Job state about the stored tables, which becomes stale when one of them is reset. Each audit
# table maps to the table it tracks, or to None if each row's ``target`` names that table.
AUDIT_TABLES = {
    **{
        f"{job}_{suffix}": "replies" if job == "insert_replies" else None
        for job in "forum_import bulk_insert insert_with_lookup insert_links insert_replies".split()
        for suffix in ("outcomes", "rejected")
    },
    "ingest_outcomes": None,
    "quarantine/raw_records": None,
    "school_create_outcomes": None,
    "streamed_create_outcomes": None,
    "user_save_outcomes": "users",
    "user_versions": "users",
    "seen/user_save": "users",
    "like_counts": "question_likes",
    "merged_likes": "question_likes",
}


def get_foreign_keys(table: str) -> list[ForeignKey]:
    """Return the foreign keys declared on ``table``."""
    return [key for key in FOREIGN_KEYS if key.table == table]


def parent_of(table: str, column: str) -> str:
    """Return the table referenced by ``table.column``."""
    return {key.column: key.parent for key in get_foreign_keys(table)}[column]


def get_parent_tables(tables: Iterable[str]) -> list[str]:
    """Return the tables referenced by the foreign keys of ``tables``."""
    return sorted({key.parent for table in tables for key in get_foreign_keys(table)})


def group_by_dependency_level(tables: Iterable[str]) -> Iterator[list[str]]:
    """Yield groups of tables in topological order, parents first, ignoring self-references."""
    remaining = list(tables)
    while remaining:
        level = [
            name
            for name in remaining
            if set(get_parent_tables([name])) & set(remaining) <= {name}
        ]
        remaining = [name for name in remaining if name not in level]
        yield level
