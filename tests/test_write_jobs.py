"""Test write jobs against row-by-row reference implementations and verify failure recovery."""

import json
from pathlib import Path

import pytest

from askmill import Warehouse
from askmill.jobs import JOBS
from askmill.plans import feeds, imports, integrity, reports, saves
from askmill.schema import FORUM_TABLES, SCHOOL_TABLES, STORED_TABLES
from tests.support import (
    Stopped,
    add_file,
    assert_results_equal,
    sort_rows,
    collect_sorted_rows,
    run_sql,
    get_job_sql,
    stop_at_commit,
    write_tables,
)


def deduplicate_and_sort_calls(log):
    return [call for _, call in sorted({call["seq"]: call for call in log}.items())]


def insert_sequentially(tables, log, targets):
    """Append import rows for ``targets`` to in-memory tables and return rejected ``seq`` values."""

    def lookup_min_id(table_name, column_index, lookup_value):
        return min(
            (
                row[0]
                for row in tables.get(table_name, [])
                if row[column_index] == lookup_value
            ),
            default=None,
        )

    rejected_seqs = []
    for row in deduplicate_and_sort_calls(log):
        if (target := row["target"]) not in targets:
            continue
        user_id = lookup_min_id("users", 1, row["first_name"])
        question_id = lookup_min_id("questions", 1, row["title"])
        names = (row["first_name"], row["last_name"])
        values = {
            "users": names,
            "questions": (row["title"], row["body"], user_id),
            "question_follows": (question_id, user_id),
            "question_likes": (question_id, user_id),
            "replies": (
                question_id,
                lookup_min_id("replies", 4, row["parent_body"]),
                user_id,
                row["body"],
            ),
            "departments": (row["department_name"],),
            "professors": (
                *names,
                lookup_min_id("departments", 1, row["department_name"]),
            ),
        }[target]
        record = dict(zip(STORED_TABLES[target].values, values))
        if any(
            value is None and column != "reply_id" for column, value in record.items()
        ):
            rejected_seqs.append(row["seq"])
        else:
            tables[target].append(
                (
                    max((existing[0] for existing in tables[target]), default=0) + 1,
                    *values,
                )
            )
    return rejected_seqs


def assert_stored(spark, warehouse_dir, expected_tables):
    warehouse = Warehouse(spark, str(warehouse_dir))
    for name, rows in expected_tables.items():
        assert warehouse[name].dtypes == list(STORED_TABLES[name].types.items())
        assert collect_sorted_rows(warehouse[name]) == sort_rows(rows), name


def test_forum_import_overwrites_all_forum_tables(
    spark, odd, odd_folder, empty_folder, tmp_path
):
    expected = {name: [] for name in FORUM_TABLES}
    rejected_seqs = insert_sequentially(expected, odd["import_rows"], FORUM_TABLES)
    assert all(expected.values())
    imports.forum_import(spark, odd_folder, str(tmp_path))
    assert_stored(spark, tmp_path, expected)
    rejected_rows = collect_sorted_rows(
        Warehouse(spark, str(tmp_path))["forum_import_rejected"]
    )
    assert [row[0] for row in rejected_rows] == rejected_seqs

    imports.forum_import(spark, empty_folder, str(tmp_path))
    assert_stored(spark, tmp_path, dict.fromkeys(FORUM_TABLES, ()))


def test_school_setup_succeeds_only_once(spark, odd, odd_folder, tmp_path):
    expected = {name: [] for name in SCHOOL_TABLES}
    insert_sequentially(expected, odd["import_rows"], SCHOOL_TABLES)
    with stop_at_commit(1), pytest.raises(Stopped):
        imports.school_setup(spark, odd_folder, str(tmp_path))
    imports.school_setup(spark, odd_folder, str(tmp_path))
    for populated_dir in (str(tmp_path), odd_folder):
        with pytest.raises(FileExistsError):
            imports.school_setup(spark, odd_folder, populated_dir)
    assert_stored(spark, tmp_path, expected)


def test_appends_to_same_output_are_cumulative(spark, odd, odd_folder, tmp_path):
    expected = {name: list(odd[name]) for name in STORED_TABLES}
    for job, targets in [
        (imports.bulk_insert, ["users", "departments"]),
        (imports.insert_with_lookup, ["questions", "professors"]),
        (imports.insert_links, ["question_follows", "question_likes"]),
        (imports.insert_replies, ["replies"]),
    ]:
        job(spark, odd_folder, str(tmp_path))
        insert_sequentially(expected, odd["import_rows"], targets)
    assert_stored(spark, tmp_path, expected)


def test_user_save_matches_sequential_execution(spark, odd, odd_folder, tmp_path):
    users = {user_id: names for user_id, *names in odd["users"]}
    for call in deduplicate_and_sort_calls(odd["user_saves"]):
        names = [call["fname"], call["lname"]]
        if None not in names and (call["id"] is None or call["id"] in users):
            users[max(users) + 1 if call["id"] is None else call["id"]] = names
    saves.user_save(spark, odd_folder, str(tmp_path))
    assert_stored(
        spark,
        tmp_path,
        {"users": [(user_id, *names) for user_id, names in users.items()]},
    )


def test_create_jobs_append_inserted_records(spark, odd, odd_folder, tmp_path):
    jobs = {
        "departments": saves.department_create,
        "professors": saves.professor_create,
    }
    for name, job in jobs.items():
        inserted_df = job(spark, odd_folder, str(tmp_path)).where("status = 'inserted'")
        inserted_rows = collect_sorted_rows(
            inserted_df.select("new_id", *STORED_TABLES[name].values)
        )
        assert inserted_rows
        assert_stored(spark, tmp_path, {name: odd[name] + inserted_rows})


def test_ingest_stores_or_quarantines_every_record(spark, odd, odd_folder, tmp_path):
    result = feeds.ingest_records(spark, odd_folder, str(tmp_path))
    outcomes = {row.seq: row for row in result.collect()}
    expected = {name: list(odd[name]) for name in STORED_TABLES}
    for record in run_sql(get_job_sql("conform_records"), odd_folder).to_pylist():
        if (outcome := outcomes[record["seq"]]).status == "inserted":
            values = [record[column] for column in STORED_TABLES[outcome.target].values]
            expected[outcome.target].append((outcome.id, *values))
    assert_stored(spark, tmp_path, expected)

    quarantine_df = Warehouse(spark, str(tmp_path))["quarantine/raw_records"]
    assert collect_sorted_rows(quarantine_df.select("seq", "attributes", "status")) == [
        (record["seq"], record["attributes"], outcomes[record["seq"]].status)
        for record in deduplicate_and_sort_calls(odd["raw_records"])
        if outcomes[record["seq"]].status != "inserted"
    ]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("insert_replies", "replies"),
        ("user_save", "users"),
        ("professor_create", "professors"),
        ("ingest_records", "question_likes"),
        ("like_counts_merge", "like_counts"),
    ],
)
def test_reruns_after_failure_are_idempotent(spark, odd_folder, tmp_path, name, table):
    with stop_at_commit(2 if name == "like_counts_merge" else 1), pytest.raises(
        Stopped
    ):
        JOBS[name](spark, odd_folder, str(tmp_path))
    snapshots = []
    for _ in range(2):
        assert_results_equal(
            JOBS[name](spark, odd_folder, str(tmp_path)),
            run_sql(get_job_sql(name), odd_folder),
        )
        snapshots.append(collect_sorted_rows(Warehouse(spark, str(tmp_path))[table]))
    assert snapshots[0] == snapshots[1]


@pytest.mark.parametrize(
    ("name", "log"),
    [
        ("user_save", "user_saves"),
        ("insert_replies", "import_rows"),
        ("like_counts_merge", "raw_records"),
    ],
)
def test_log_can_be_applied_incrementally(spark, odd, tmp_path, name, log):
    calls = deduplicate_and_sort_calls(odd[log])
    input_dir = write_tables(tmp_path / "in", **{**odd, log: calls[: len(calls) // 2]})
    JOBS[name](spark, input_dir, str(tmp_path / "out"))
    add_file(input_dir, log, calls[len(calls) // 2 :])
    assert_results_equal(
        JOBS[name](spark, input_dir, str(tmp_path / "out")),
        run_sql(get_job_sql(name), input_dir),
    )


def test_pruning_quarantines_all_orphans_without_losing_rows(
    spark, odd, odd_folder, tmp_path
):
    assert not integrity.prune_orphans(spark, odd_folder, str(tmp_path)).isEmpty()
    warehouse = Warehouse(spark, str(tmp_path))
    for name in STORED_TABLES:
        quarantine_table = f"quarantine/{name}"
        removed_rows = (
            collect_sorted_rows(warehouse[quarantine_table].drop("direct"))
            if quarantine_table in warehouse
            else []
        )
        assert sort_rows(
            collect_sorted_rows(warehouse[name]) + removed_rows
        ) == sort_rows(odd[name])
    assert integrity.check_foreign_keys(spark, str(tmp_path)).isEmpty()


def test_pruning_preserves_output_of_earlier_jobs(spark, odd, odd_folder, tmp_path):
    output_dir = str(tmp_path)
    users = collect_sorted_rows(
        saves.user_save(spark, odd_folder, output_dir).drop("last_seq")
    )
    removed_df = integrity.prune_orphans(spark, odd_folder, output_dir).where(
        "table_name = 'replies'"
    )
    assert integrity.prune_orphans(spark, odd_folder, output_dir).isEmpty()
    assert (
        len(users) > len(odd["users"])
        and collect_sorted_rows(Warehouse(spark, output_dir)["users"]) == users
    )
    assert (
        Warehouse(spark, output_dir)["quarantine/replies"].count()
        == removed_df.count()
        > 0
    )


@pytest.mark.parametrize("restart", ["reset_tables", "forum_import"])
def test_inserts_are_reapplied_after_forum_reset(spark, odd_folder, tmp_path, restart):
    def read_ids(table_name):
        return collect_sorted_rows(
            Warehouse(spark, str(tmp_path))[table_name].select("id")
        )

    imports.bulk_insert(spark, odd_folder, str(tmp_path))
    JOBS[restart](spark, odd_folder, str(tmp_path))
    user_ids = read_ids("users")
    department_ids = read_ids("departments")
    outcomes_df = imports.bulk_insert(spark, odd_folder, str(tmp_path))
    inserted_ids = collect_sorted_rows(
        outcomes_df.where("target = 'users' AND status = 'inserted'").select("id")
    )
    assert inserted_ids and read_ids("users") == user_ids + inserted_ids
    assert read_ids("departments") == department_ids


def test_user_saves_are_reapplied_after_reset(spark, odd_folder, tmp_path):
    saves.user_save(spark, odd_folder, str(tmp_path))
    JOBS["reset_tables"](spark, odd_folder, str(tmp_path))
    new_user_count = saves.user_save_insert(spark, odd_folder).count()
    assert (
        saves.user_save(spark, odd_folder, str(tmp_path)).count() == new_user_count > 0
    )


def test_json_pages_contain_each_reply_exactly_once(spark, odd, odd_folder, tmp_path):
    reports.question_pages(spark, odd_folder, str(tmp_path), page_size=7)
    [pages_dir] = Warehouse(spark, str(tmp_path)).folders("question_pages")
    lines = b"".join(
        file.read_bytes() for file in Path(pages_dir).glob("*.json")
    ).splitlines()
    pages = sorted(
        map(json.loads, lines), key=lambda page: (page["question_id"], page["page"])
    )
    question_ids = {question[0] for question in odd["questions"]}
    assert {page["question_id"] for page in pages} == question_ids
    assert all(
        len(page["replies"]) == 7 for page in pages if page["page"] < page["num_pages"]
    )
    assert [
        (page["question_id"], reply["id"], reply["reply_id"], reply["body"])
        for page in pages
        for reply in page["replies"]
    ] == sorted(
        (question_id, reply_id, parent_id, body)
        for reply_id, question_id, parent_id, _, body in odd["replies"]
        if question_id in question_ids
    )
