"""Test physical plan properties that affect performance on large tables."""

import io
import re
from contextlib import redirect_stdout
from unittest import mock

import pytest

from askmill import Forum
from askmill.jobs import JOBS
from tests.support import (
    assert_results_equal,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    override_settings,
    get_job_sql,
    write_tables,
)


@pytest.fixture
def plan(spark, odd_folder, as_if_large):
    return lambda job_name: get_physical_plan(JOBS[job_name](spark, odd_folder))


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the intermediate DataFrames a job writes, as its final plan omits their lineage."""
    written_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )
    return written_dfs


def test_point_lookup_predicate_is_pushed_down(spark, odd_folder):
    forum = Forum.open(spark, odd_folder)
    assert "EqualTo(id,7)" in get_physical_plan(forum.question_by_id(7))
    assert "EqualTo(question_id,7)" in get_physical_plan(forum.likers_for_question(7))


@pytest.mark.parametrize(
    "name",
    [
        "user_average_karma",
        "question_summary",
        "answer_finder_calls",
        "check_foreign_keys",
    ],
)
def test_unused_body_column_is_pruned(plan, name):
    assert "body" not in plan(name)


@pytest.mark.parametrize("name", ["most_liked_questions", "karma_leaderboard"])
def test_top_n_avoids_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text
    assert "rangepartitioning" not in plan_text and "SinglePartition" not in plan_text


@pytest.mark.parametrize("name", ["top_questions_per_author", "followed_reply_feed"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    limit_below_shuffle = (
        r"Exchange hashpartitioning\(user_id.*\n.*WindowGroupLimit .* Partial"
    )
    assert re.search(limit_below_shuffle, plan(name))


def test_likes_are_partially_aggregated_before_shuffle(plan):
    assert re.search(
        r"partial_count.*\n(?!.*Exchange).*\n.*FileScan", plan("question_num_likes")
    )


@pytest.mark.parametrize(
    "name", ["conform_records", "check_not_null", "check_primary_key"]
)
def test_json_is_parsed_once(plan, name):
    assert plan(name).count("from_json") == 1


@pytest.mark.parametrize(
    "name",
    [
        "reply_question",
        "user_authored_questions",
        "user_liked_questions",
        "question_by_id",
    ],
)
def test_highly_compressed_question_bodies_are_not_broadcast(
    spark, odd, tmp_path, name
):
    questions = [
        (question_id, "same", "long " * 2000, 1) for question_id in range(1000)
    ]
    users = [(user_id, "", "") for user_id in range(50_000)]
    folder = write_tables(tmp_path, **{**odd, "questions": questions, "users": users})
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        result_df = JOBS[name](spark, folder)
        assert not any(
            "body" in columns for columns in get_broadcast_columns(result_df)
        )
        assert_results_equal(result_df, run_sql(get_job_sql(name), folder))


@pytest.mark.parametrize(
    "name", ["question_summary", "question_pages", "user_save_outcomes"]
)
def test_highly_compressed_user_names_are_not_broadcast(
    spark, odd, tmp_path, written, name
):
    users = [(user_id, "long " * 2000, "") for user_id in range(1000)]
    folder = write_tables(tmp_path, **{**odd, "users": users})
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        job_dfs = [JOBS[name](spark, folder), *written]
        assert not re.search(
            "fname|_stored", str([get_broadcast_columns(df) for df in job_dfs])
        )


@pytest.fixture(scope="module")
def large_forum(tmp_path_factory):
    ids = range(30_000)
    edges = [(edge_id, edge_id * 7 % 9000, edge_id * 11 % 9000) for edge_id in ids]
    return write_tables(
        tmp_path_factory.mktemp("large"),
        users=[(user_id, f"f{user_id}", "") for user_id in ids],
        questions=[
            (question_id, f"t{question_id}", "", question_id // 2)
            for question_id in ids
        ],
        question_likes=edges,
        question_follows=edges,
    )


@pytest.mark.parametrize(
    "call",
    [
        lambda forum: forum.followers_for_question(7),
        lambda forum: forum.followed_questions_for_user(7),
        lambda forum: forum.likers_for_question(7),
        lambda forum: forum.liked_questions_for_user(7),
        lambda forum: forum.liked_questions(forum.user_by_id(7)),
    ],
)
def test_point_lookup_avoids_shuffle(spark, large_forum, call):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        result_df = call(Forum.open(spark, large_forum))
        assert (
            result_df.collect()
            and "Exchange hashpartitioning" not in get_physical_plan(result_df)
        )


def test_single_user_karma_filters_likes_before_aggregation(spark, large_forum):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        forum = Forum.open(spark, large_forum)
        result_df = forum.average_karma(forum.user_by_id(7))
        semi_join_below_count = (
            r"partial_count.*\n.*BroadcastHashJoin \[question_id.*LeftSemi"
        )
        assert re.search(semi_join_below_count, get_physical_plan(result_df))
        assert collect_sorted_rows(result_df) == collect_sorted_rows(
            forum.average_karma().where("user_id = 7")
        )


@pytest.mark.parametrize(
    ("name", "table"),
    [("answer_finder_calls", "question_likes"), ("user_by_name", "users")],
)
def test_table_is_scanned_once_for_all_finder_calls(spark, plan, name, table):
    with override_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert plan(name).count(f"/{table}.parquet") == 1


def test_ingest_joins_and_shuffles_text_columns_once(plan, written):
    plan("ingest_records")
    text_join_plans = [
        plan_text
        for plan_text in map(get_physical_plan, written)
        if "fname#" in plan_text and "Join" in plan_text
    ]
    [decision_plan] = [
        plan_text for plan_text in text_join_plans if "sent_at" in plan_text
    ]
    assert decision_plan.count("from_json") == 1
    pruned_plans = [
        plan_text
        for plan_text in map(get_physical_plan, written)
        if re.search(r"Filters: .*destination", plan_text)
    ]
    assert len(pruned_plans) == 8 and not any(
        "Join" in plan_text for plan_text in pruned_plans
    )


def get_broadcast_columns(df):
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain("formatted")
    return re.findall(r"BroadcastExchange\nInput (.*)", explain_output.getvalue())


def test_edges_are_counted_without_extra_shuffle(
    spark, large_forum, as_if_large, written
):
    with mock.patch("askmill.operators.sizes.ROWS_PER_TASK", 400):
        JOBS["user_influence"](spark, large_forum, iterations=1)
    assert not re.search(
        r"hashpartitioning\(source#\w+, target", get_physical_plan(written[0])
    )
