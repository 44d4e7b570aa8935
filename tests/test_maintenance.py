"""Test the output written by the merge, refresh and export jobs."""

import sqlite3
from contextlib import closing
from pathlib import Path

import pytest

from askmill import Warehouse
from askmill.plans import maintenance
from askmill.schema import FORUM_TABLES, SCHOOL_TABLES
from tests.support import (
    Stopped,
    sort_rows,
    read_rows,
    collect_sorted_rows,
    stop_at_commit,
    write_tables,
)


def test_reposts_are_merged_into_original_question_idempotently(spark, tmp_path):
    input_path = write_tables(
        tmp_path / "in",
        questions=[(1, "t", "", 7), (2, "t", "", 7), (3, "t", "", 8)],
        replies=[(1, 2, None, 5, "a"), (2, 2, 1, 5, "a")],
        question_likes=[(1, 2, 5), (2, 1, 5), (3, 1, 6), (4, 3, 5), (5, 3, 5)],
    )
    output_path = str(tmp_path / "out")
    assert collect_sorted_rows(
        maintenance.merge_reposted_questions(spark, input_path, output_path)
    ) == [
        ("question_likes", 1, "moved", 2, 1),
        ("question_likes", 2, "removed", 1, 1),
        ("questions", 2, "removed", 2, 1),
        ("replies", 1, "moved", 2, 1),
        ("replies", 2, "moved", 2, 1),
    ]
    assert maintenance.merge_reposted_questions(
        spark, input_path, output_path
    ).isEmpty()
    warehouse = Warehouse(spark, output_path)
    assert collect_sorted_rows(warehouse["questions"]) == [
        (1, "t", "", 7),
        (3, "t", "", 8),
    ]
    assert collect_sorted_rows(warehouse["replies"]) == [
        (1, 1, None, 5, "a"),
        (2, 1, 1, 5, "a"),
    ]
    assert collect_sorted_rows(warehouse["question_likes"]) == [
        (1, 1, 5),
        (3, 1, 6),
        (4, 3, 5),
        (5, 3, 5),
    ]


def test_interrupted_refresh_resumes_and_returns_complete_report(spark, tmp_path):
    input_path = write_tables(
        tmp_path / "in",
        users=[(1, "a", "a")],
        questions=[(1, "adopted", "", 3), (2, "orphaned", "", 9)],
        raw_records=[(10, None, "users", '{"fname": "b", "lname": "b"}')],
        user_saves=[
            (20, 2, "c", "c"),
            (21, None, "d", "d"),
            (22, 1, "a", "a"),
            (23, 9, "e", "e"),
        ],
        school_creates=[
            (30, "professors", None, None, "f", "f", 1),
            (31, "professors", None, None, "g", "g", 2),
            (32, "departments", None, "art"),
        ],
    )
    output_path = str(tmp_path / "out")
    with stop_at_commit(3), pytest.raises(Stopped):
        maintenance.database_refresh(spark, input_path, output_path)
    assert collect_sorted_rows(
        maintenance.database_refresh(spark, input_path, output_path)
    ) == [
        ("departments", 1, "department_create", 32, False, False),
        ("professors", 1, "professor_create", 30, False, False),
        ("professors", 2, "professor_create", 31, False, True),
        ("questions", 2, "stored", None, False, True),
        ("users", 1, "stored", None, True, False),
        ("users", 2, "ingest_records", 10, True, False),
        ("users", 3, "user_save", 21, False, False),
    ]
    assert [
        user[1] for user in collect_sorted_rows(Warehouse(spark, output_path)["users"])
    ] == ["a", "c", "d"]


def test_exported_sql_scripts_recreate_tables(spark, data_root, tmp_path):
    input_path = str(data_root / "sf0.001")
    statements_df = maintenance.export_sql_scripts(spark, input_path, str(tmp_path))
    statement_rows = collect_sorted_rows(
        statements_df.select("script", "position", "statement")
    )
    for script, tables in {"forum": FORUM_TABLES, "school": SCHOOL_TABLES}.items():
        [script_dir] = Warehouse(spark, str(tmp_path)).folders(f"scripts/{script}")
        sql = b"".join(
            file.read_bytes() for file in sorted(Path(script_dir).glob("*.txt"))
        ).decode()
        assert sql.endswith(
            "".join(
                f"{statement}\n"
                for row_script, _, statement in statement_rows
                if row_script == script
            )
        )
        with closing(sqlite3.connect(":memory:")) as connection:
            connection.executescript(sql * (2 if script == "forum" else 1))
            for name in tables:
                expected_rows = sort_rows(
                    row.values() for row in read_rows(input_path, name)
                )
                assert (
                    sort_rows(connection.execute(f"SELECT * FROM {name}"))
                    == expected_rows
                )
