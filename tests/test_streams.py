"""Test streaming jobs with out-of-order rows, duplicates and mid-run restarts."""

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from askmill import Warehouse
from askmill.jobs import JOBS
from askmill.operators import finders
from askmill.schema import STORED_TABLES
from askmill.streaming import engagement
from askmill.streaming.runner import STATE_STORE_SETTINGS, TriggerConfig
from tests.odd_data import write_multi_file_tables
from tests.support import (
    add_file,
    assert_results_equal,
    sort_rows,
    collect_sorted_rows,
    run_sql,
    get_job_sql,
    stop_at_commit,
    write_tables,
)

STREAM_JOBS_WITH_SQL = [
    name for name in JOBS if name.startswith("stream_") and get_job_sql(name)
]


@pytest.fixture(scope="module")
def arrivals(odd, tmp_path_factory):
    return write_multi_file_tables(tmp_path_factory.mktemp("arrivals"), odd, 3)


def run_with_restarts(spark, job_name, input_dir, output_dir):
    """Run a stream, restarting it just after the first commit and just before the second.

    Returns the final result and a warehouse snapshot taken after the two interruptions.
    """

    def run_stream():
        return JOBS[job_name](
            spark, input_dir, str(output_dir), TriggerConfig(files_per_batch=1)
        )

    for published in (True, False):
        with stop_at_commit(1, published), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            run_stream()
    partial_snapshot = Warehouse(spark, str(output_dir))
    return run_stream(), partial_snapshot


@pytest.mark.parametrize("name", STREAM_JOBS_WITH_SQL)
def test_result_is_independent_of_restarts_and_batch_size(
    spark, arrivals, tmp_path, name
):
    result, _ = run_with_restarts(spark, name, arrivals, tmp_path)
    assert_results_equal(result, run_sql(get_job_sql(name), arrivals))


def test_only_orphan_replies_remain_pending_after_many_batches_and_restarts(
    spark, odd, tmp_path
):
    input_dir = write_multi_file_tables(tmp_path / "in", odd, 20)
    result, _ = run_with_restarts(
        spark, "stream_reply_parents", input_dir, tmp_path / "out"
    )
    assert_results_equal(
        result, run_sql(get_job_sql("stream_reply_parents"), input_dir)
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    reply_ids = {reply[0] for reply in odd["replies"]}
    orphans = [
        reply[:1] for reply in odd["replies"] if reply[2] not in {None, *reply_ids}
    ]
    assert warehouse.has_batch("reply_parents", 19)
    assert collect_sorted_rows(warehouse["waiting_replies"].select("id")) == sorted(
        orphans
    )


def test_title_index_is_built_once_across_batches(spark, arrivals, tmp_path):
    with mock.patch.object(
        finders, "first_matches", wraps=finders.first_matches
    ) as first_matches_spy:
        JOBS["stream_question_lookups"](
            spark, arrivals, str(tmp_path), TriggerConfig(files_per_batch=1)
        )
    assert first_matches_spy.call_count == 1


def test_user_upsert_keeps_highest_seq_and_preserves_generated_ids(
    spark, odd, arrivals, tmp_path
):
    result, partial_snapshot = run_with_restarts(
        spark, "stream_user_save", arrivals, tmp_path
    )
    expected = {("stored", user_id): names for user_id, *names in odd["users"]}
    null_name_seqs = set()
    for call in sorted(odd["user_saves"], key=lambda call: call["seq"]):
        names = [call["fname"], call["lname"]]
        if None in names:
            null_name_seqs.add(call["seq"])
        elif call["id"] is None:
            expected["inserted", call["seq"]] = names
        elif ("stored", call["id"]) in expected:
            expected["stored", call["id"]] = names
    assert collect_sorted_rows(result.drop("id")) == sort_rows(
        (*key, *names) for key, names in expected.items()
    )

    existing_ids = sorted(user[0] for user in odd["users"])
    new_ids = range(
        existing_ids[-1] + 1, existing_ids[-1] + 1 + len(expected) - len(existing_ids)
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert [user[0] for user in collect_sorted_rows(warehouse["users"])] == [
        *existing_ids,
        *new_ids,
    ]
    inserted_before_restart = {
        user
        for user in collect_sorted_rows(partial_snapshot["users"])
        if user[0] in new_ids
    }
    assert inserted_before_restart and inserted_before_restart < set(
        collect_sorted_rows(warehouse["users"])
    )
    assert [
        call[0] for call in collect_sorted_rows(warehouse["quarantine/user_saves"])
    ] == sorted(null_name_seqs)


def test_create_calls_are_applied_exactly_once(spark, odd, arrivals, tmp_path):
    result, partial_snapshot = run_with_restarts(
        spark, "stream_school_create", arrivals, tmp_path
    )
    warehouse = Warehouse(spark, str(tmp_path))
    for target, job_name in [
        ("departments", "department_create"),
        ("professors", "professor_create"),
    ]:
        batch_results = {
            call["seq"]: call
            for call in run_sql(get_job_sql(job_name), arrivals).to_pylist()
        }
        outcomes = sorted(result.where(result.target == target).collect())
        assert [(row.seq, row.status) for row in outcomes] == sorted(
            (seq, call["status"]) for seq, call in batch_results.items()
        )
        assert sort_rows([row.new_id] for row in outcomes) == sort_rows(
            [call["new_id"]] for call in batch_results.values()
        )
        inserted_rows = [
            (
                row.new_id,
                *[
                    batch_results[row.seq][column]
                    for column in STORED_TABLES[target].values
                ],
            )
            for row in outcomes
            if row.status == "inserted"
        ]
        assert collect_sorted_rows(warehouse[target]) == sort_rows(
            odd[target] + inserted_rows
        )
        assert (
            set(odd[target])
            < set(collect_sorted_rows(partial_snapshot[target]))
            < set(collect_sorted_rows(warehouse[target]))
        )


def test_routes_valid_records_and_quarantines_invalid_records(
    spark, odd, arrivals, tmp_path
):
    trigger = TriggerConfig(files_per_batch=2)
    result = JOBS["stream_record_validation"](spark, arrivals, str(tmp_path), trigger)
    statuses = {row.seq: row.status for row in result.collect()}
    warehouse = Warehouse(spark, str(tmp_path))
    conformed_records = run_sql(get_job_sql("conform_records"), arrivals).to_pylist()
    for name, table in STORED_TABLES.items():
        assert collect_sorted_rows(warehouse[f"valid/{name}"]) == sort_rows(
            [record[column] for column in ["seq", *table.columns]]
            for record in conformed_records
            if record["target"] == name and statuses[record["seq"]] == "valid"
        )
    raw_attributes = {
        record["seq"]: record["attributes"] for record in odd["raw_records"]
    }
    assert collect_sorted_rows(
        warehouse["quarantine/invalid_records"].select("seq", "attributes", "status")
    ) == [
        (seq, raw_attributes[seq], status)
        for seq, status in sorted(statuses.items())
        if status != "valid"
    ]


def test_likes_are_counted_when_late_question_arrives(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", question_likes=[(1, 7, 1), (2, 7, 1), (3, 8, 1)]
    )

    def run_karma_stream():
        return collect_sorted_rows(
            engagement.stream_user_karma(spark, input_dir, str(tmp_path / "out"))
        )

    assert run_karma_stream() == []
    add_file(input_dir, "questions", [(7, "", "", 5), (9, "", "", 5)])
    assert run_karma_stream() == [(5, 2, 2, 1.0)]
    add_file(input_dir, "question_likes", [(4, 7, 2)])
    assert run_karma_stream() == run_karma_stream() == [(5, 2, 3, 1.5)]
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_stream_with_committed_batches_fails_without_checkpoint(
    spark, arrivals, tmp_path
):
    Warehouse(spark, str(tmp_path)).commit(batch=("user_karma", 4))
    with pytest.raises(FileNotFoundError, match="_checkpoints/user_karma"):
        engagement.stream_user_karma(spark, arrivals, str(tmp_path))


def test_like_counts_are_zero_for_empty_source(spark, tmp_path):
    add_file(tmp_path, "questions", [(7, "", "", 5)])
    (tmp_path / "question_likes.parquet").mkdir()
    assert collect_sorted_rows(
        engagement.stream_question_num_likes(spark, str(tmp_path))
    ) == [(7, 0, None)]
