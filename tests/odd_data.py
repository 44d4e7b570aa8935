"""A small edge-case dataset for tests. All data, including the malformed JSON, is synthetic.

Covers negative, zero and 64-bit ids, one hot key per foreign key, orphan rows, cycles, a deep
reply chain, near-duplicate strings, and calls that are incomplete, out of order or duplicated.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from askmill.operators.finders import FINDERS
from askmill.schema import BIGINT, STORED_TABLES
from tests.support import add_file

TEXTS = [
    "",
    " ",
    "NULL",
    "Ada",
    "ada",
    "Ada ",
    "Ren\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Rene\N{COMBINING ACUTE ACCENT}",
    'O\'Neil "x" \\ %_',
    "two\nlines\r\N{LINE SEPARATOR}",
    "\U0001f600 日本語",
    "long " * 80,
    "long " * 80 + "!",
]

UNKNOWN_IDS = [-1, 999, 2**62 + 999]

INVALID_JSON = [
    None,
    "",
    "[1, 2]",
    "null",
    '"text"',
    '{"id": 1',
    '{"id": 1} x',
    "{'id': 1}",
]
INVALID_INTEGERS = [None, 1.5, 2.0, True, "", "n/a", " 7", "+7", "7\n", 2**63, [7]]


def generate_edge_case_tables(seed=0):
    """Generate all twelve tables as lists of rows, keyed by table name."""
    rng = random.Random(seed)

    def make_ids(count):
        return [
            0,
            -7,
            2**62 + rng.randrange(9),
            *rng.sample(range(1, 3 * count), count - 3),
        ]

    users = make_ids(30)
    questions = make_ids(40)
    replies = make_ids(220)
    follows = make_ids(120)
    likes = make_ids(300)
    departments = make_ids(6)
    professors = make_ids(20)

    def sample_fk(parent_ids):
        draw = rng.random()
        return (
            parent_ids[0]
            if draw < 0.33
            else rng.choice(UNKNOWN_IDS if draw > 0.96 else parent_ids)
        )

    def sample_text():
        return rng.choice(TEXTS)

    def maybe_null(value, null_rate=0.1):
        return None if rng.random() < null_rate else value

    def sample_nullable_text():
        return maybe_null(
            sample_text() if rng.random() < 0.7 else f"new {rng.randrange(4)}"
        )

    def sample_timestamp():
        start = datetime(2025, 3, 1, 22, tzinfo=UTC)
        offset = timedelta(
            minutes=30 * rng.randrange(8), microseconds=-rng.randrange(2)
        )
        return maybe_null(start + offset)

    def make_log(key_column, count, make_row, with_duplicates=True):
        rows = [{key_column: row_id, **make_row()} for row_id in make_ids(count)]
        rows += rng.choices(rows, k=count // 5 if with_duplicates else 0)
        rng.shuffle(rows)
        return rows

    parents = {
        reply: maybe_null(sample_fk(replies[: i + 1]), 0.3)
        for i, reply in enumerate(replies)
    }
    parents[replies[0]] = None
    parents |= dict(zip(replies[101:120], replies[100:119]))
    parents |= {
        replies[100]: None,
        replies[130]: replies[130],
        replies[140]: UNKNOWN_IDS[1],
    }
    parents |= {
        replies[131]: replies[132],
        replies[132]: replies[133],
        replies[133]: replies[131],
    }
    hot_question_replies = set(replies[100:134])

    def make_attributes_json(target):
        if rng.random() < 0.1:
            return rng.choice(INVALID_JSON)
        record = {"extra": {"id": 5}}
        for column, dtype in STORED_TABLES.get(
            target, STORED_TABLES["users"]
        ).types.items():
            number = rng.randrange(40) if column == "id" else sample_fk(questions)
            value = rng.choice(
                [number, str(number)]
                if dtype == BIGINT
                else [sample_text(), sample_text(), 12]
            )
            draw = rng.random() * (0.4 if column == "id" else 1)
            if draw < 0.06:
                record[column] = (
                    rng.choice(INVALID_INTEGERS) if dtype == BIGINT else None
                )
            else:
                record[column.upper() if draw < 0.1 else column] = value
        return json.dumps(record, ensure_ascii=rng.random() < 0.5)

    def make_raw_record():
        target = rng.choice([*STORED_TABLES, *["question_likes"] * 5, "Users", None])
        return {
            "sent_at": sample_timestamp(),
            "target": target,
            "attributes": make_attributes_json(target),
        }

    def make_import_row():
        fields = (
            "first_name",
            "last_name",
            "title",
            "body",
            "parent_body",
            "department_name",
        )
        target = rng.choice([*STORED_TABLES, "replies", "user"])
        return {"target": target, **{field: sample_nullable_text() for field in fields}}

    def make_user_save():
        user_id = rng.choice(
            [None, sample_fk(users), max(users) + rng.randrange(1, 12)]
        )
        return {
            "id": user_id,
            "fname": sample_nullable_text(),
            "lname": sample_nullable_text(),
        }

    def make_school_create():
        return {
            "target": rng.choice(
                ["departments", "professors", "professors", "Professors"]
            ),
            "id": maybe_null(sample_fk(departments), 0.85),
            "department_id": maybe_null(sample_fk(departments)),
            **{
                field: sample_nullable_text()
                for field in ("name", "first_name", "last_name")
            },
        }

    def make_finder_call():
        ids_by_entity = {"user": users, "question": questions, "reply": replies}
        ids_by_entity |= {"follow": follows, "like": likes}
        return {
            "called_at": sample_timestamp(),
            "finder": rng.choice([*FINDERS, "USER_BY_ID"]),
            **{
                f"{name}_id": maybe_null(sample_fk(ids))
                for name, ids in ids_by_entity.items()
            },
            **{field: sample_nullable_text() for field in ("fname", "lname", "title")},
        }

    return {
        "users": [(user, sample_text(), sample_text()) for user in users],
        "questions": [
            (question, sample_text(), sample_text(), sample_fk(users[:12]))
            for question in questions
        ],
        "question_follows": [
            (row_id, sample_fk(questions[:30]), sample_fk(users)) for row_id in follows
        ],
        "replies": [
            (
                reply,
                (
                    questions[0]
                    if reply in hot_question_replies
                    else sample_fk(questions[:30])
                ),
                parents[reply],
                users[1] if reply in hot_question_replies else sample_fk(users[:25]),
                sample_text(),
            )
            for reply in replies
        ],
        "question_likes": [
            (row_id, sample_fk(questions[:34]), sample_fk(users)) for row_id in likes
        ],
        "departments": [(row_id, sample_text()) for row_id in departments],
        "professors": [
            (row_id, sample_text(), sample_text(), sample_fk(departments[:4]))
            for row_id in professors
        ],
        "import_rows": make_log("seq", 400, make_import_row, with_duplicates=False),
        "user_saves": make_log("seq", 150, make_user_save),
        "school_creates": make_log("seq", 80, make_school_create),
        "raw_records": make_log("seq", 400, make_raw_record),
        "finder_calls": make_log("call_id", 600, make_finder_call),
    }


def write_multi_file_tables(folder, tables, num_files):
    """Write each table as ``num_files`` Parquet files and return the folder path."""
    for name, rows in tables.items():
        for file_index in range(num_files):
            add_file(folder, name, rows[file_index::num_files])
    return str(folder)
