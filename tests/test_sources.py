"""Test dataset reads, warehouse commits and shared scratch directory resolution."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from askmill import Dataset, Warehouse
from askmill.jobs import JOBS
from askmill.plans import loading, saves
from askmill.schema import FORUM_TABLES, SCHOOL_TABLES, TABLES
from askmill.sources import files, scratch
from askmill.sources.dataset import SchemaError
from tests.support import (
    add_file,
    create_arrow_table,
    create_bigint_df,
    sort_rows,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    base_dataset = Dataset(
        spark, write_tables(tmp_path / "in", departments=[(1, "a"), (2, "b")])
    )
    return Warehouse(spark, str(tmp_path / "out"), base_dataset)


def departments(spark, *rows):
    return {
        "departments": spark.createDataFrame(create_arrow_table("departments", rows))
    }


def test_loaded_tables_can_be_queried_by_name(spark, tmp_path):
    loading.load_school(spark, write_tables(tmp_path, departments=[(1, "a")]))
    assert collect_sorted_rows(spark.sql("SELECT name FROM departments")) == [("a",)]


def test_load_raises_on_missing_table(spark, tmp_path):
    add_file(tmp_path, "departments", [])
    with pytest.raises(AnalysisException, match="professors"):
        loading.load_school(spark, str(tmp_path))


@pytest.mark.parametrize("job", [loading.load_school, saves.department_create])
def test_missing_column_raises_instead_of_reading_nulls(spark, tmp_path, job):
    add_file(tmp_path, "professors", [])
    add_file(tmp_path, "school_creates", [])
    pq.write_table(pa.table({"id": [1]}), tmp_path / "departments.parquet")
    with pytest.raises(SchemaError, match="lacks the columns name"):
        job(spark, str(tmp_path))


def test_stream_raises_on_missing_table_or_columns(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    with pytest.raises(AnalysisException, match="user_saves"):
        dataset.stream("user_saves")
    pq.write_table(pa.table({"seq": [1], "id": [1]}), tmp_path / "user_saves.parquet")
    with pytest.raises(SchemaError, match="lacks the columns fname, lname"):
        dataset.stream("user_saves")


@pytest.mark.parametrize(
    "name", ["check_foreign_keys", "question_num_likes", "like_by_id"]
)
def test_read_only_jobs_raise_on_missing_column(spark, tmp_path, name):
    for table in set(TABLES) - {"question_likes"}:
        add_file(tmp_path / "a 100% odd name", table, [])
    likes = pa.table({"id": [1], "question": [1], "user_id": [1]})
    pq.write_table(likes, tmp_path / "a 100% odd name" / "question_likes.parquet")
    with pytest.raises(SchemaError, match="lacks the columns question_id"):
        JOBS[name](spark, str(tmp_path / "a 100% odd name"))


def test_create_and_reset_jobs_initialize_and_truncate_output_tables(
    spark, odd, odd_folder, tmp_path
):
    loading.create_tables(spark, odd_folder, str(tmp_path))
    with pytest.raises(FileExistsError):
        loading.create_tables(spark, odd_folder, str(tmp_path))
    loading.reset_tables(spark, odd_folder, str(tmp_path))
    second_reset_df = loading.reset_tables(spark, odd_folder, str(tmp_path))
    assert dict(collect_sorted_rows(second_reset_df)) == dict.fromkeys(FORUM_TABLES, 0)
    assert collect_sorted_rows(
        Warehouse(spark, str(tmp_path))["professors"]
    ) == sort_rows(odd["professors"])


def test_create_writes_typed_empty_tables_and_raises_if_they_exist(warehouse):
    warehouse.create_tables(SCHOOL_TABLES)
    for name, table in SCHOOL_TABLES.items():
        assert warehouse[name].isEmpty() and dict(warehouse[name].dtypes) == table.types
    with pytest.raises(FileExistsError, match="departments"):
        warehouse.create_tables(SCHOOL_TABLES)


def test_reset_truncates_tables_and_can_be_repeated(spark, warehouse):
    warehouse.reset_tables(FORUM_TABLES)
    warehouse.commit(
        append={
            "users": spark.createDataFrame(create_arrow_table("users", [(1, "a", "b")]))
        }
    )
    assert warehouse["users"].count() == 1
    warehouse.reset_tables(FORUM_TABLES)
    assert all(warehouse[name].isEmpty() for name in FORUM_TABLES)


def test_first_commit_copies_base_table_and_later_commits_are_incremental(
    spark, warehouse
):
    warehouse.commit(append=departments(spark, (3, "c")))
    warehouse.commit(upsert=departments(spark, (1, "old"), (4, "d")))
    warehouse.commit(upsert=departments(spark, (1, "new")))
    assert [
        pq.read_table(folder).num_rows for folder in warehouse.folders("departments")
    ] == [3, 2, 1]
    reopened = Warehouse(spark, warehouse.path)
    assert collect_sorted_rows(reopened["departments"]) == [
        (1, "new"),
        (2, "b"),
        (3, "c"),
        (4, "d"),
    ]


def test_compaction_writes_single_parquet_folder_sorted_by_key(spark, warehouse):
    warehouse.commit(append=departments(spark, (0, "c")))
    warehouse.commit(upsert=departments(spark, (1, "new")))
    warehouse.compact("departments")
    [folder] = warehouse.folders("departments")
    assert pq.read_table(folder).to_pydict() == {
        "id": [0, 1, 2],
        "name": ["c", "new", "b"],
    }


@pytest.mark.parametrize(("row", "column"), [((3, None), "name"), ((None, "c"), "id")])
def test_append_enforces_not_null_constraints(spark, warehouse, row, column):
    with pytest.raises(
        SparkRuntimeException, match=f"departments.{column} must not be null"
    ):
        warehouse.commit(append=departments(spark, row))


def test_failed_commit_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.commit(replace=departments(spark, (1, "kept")))
    failing_df = spark.range(1).where(F.raise_error("disk full").isNull())
    with pytest.raises(SparkRuntimeException, match="disk full"):
        warehouse.commit(
            replace={**departments(spark, (1, "lost")), "other": failing_df}
        )
    for reader in (warehouse, Warehouse(spark, warehouse.path)):
        assert (
            collect_sorted_rows(reader["departments"]) == [(1, "kept")]
            and "other" not in reader
        )


def test_latest_commit_is_found_when_path_contains_glob_characters(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "out [1] {a,b}*"))
    for batch_id in range(12):
        warehouse.commit(batch=("stream", batch_id))
    assert Warehouse(spark, warehouse.path).has_batch("stream", 11)


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    warehouse.commit(replace=departments(spark, (1, "before")))
    snapshot_df = warehouse["departments"]
    warehouse.commit(
        replace={"departments": snapshot_df.withColumn("name", F.lit("after"))}
    )
    assert collect_sorted_rows(snapshot_df) == [(1, "before")]
    assert collect_sorted_rows(warehouse["departments"]) == [(1, "after")]


def test_commit_from_stale_writer_is_rejected(spark, warehouse):
    stale_writer = Warehouse(spark, warehouse.path)
    warehouse.commit(replace=departments(spark, (1, "first")))
    with pytest.raises(FileExistsError, match="another job"):
        stale_writer.commit(replace=departments(spark, (1, "second")))


def test_small_commits_are_compacted_without_rewriting_base_folder(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("askmill.sources.warehouse.MAX_FOLDERS", 3)
    expected = {key: key for key in range(5000)}
    warehouse.commit(
        replace={"counts": create_bigint_df(spark, expected.items(), "key", "value")}
    )
    [base_folder] = warehouse.folders("counts")
    for step in range(1, 8):
        changes = {-step: step} if step % 3 == 0 else {0: -step, step: -step}
        write_mode = "append" if step % 3 == 0 else "upsert"
        warehouse.commit(
            **{
                write_mode: {
                    "counts": create_bigint_df(spark, changes.items(), "key", "value")
                }
            }
        )
        expected |= changes
    assert (
        len(warehouse.folders("counts")) <= 3
        and warehouse.folders("counts")[0] == base_folder
    )
    assert collect_sorted_rows(warehouse["counts"]) == sorted(expected.items())


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    written_files = scratch.materialize(spark.range(3)).inputFiles()
    assert written_files and all(
        file.startswith(checkpoint_uri) for file in written_files
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        [scoped_file] = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
        assert files.exists(spark, scoped_file)
    assert not files.exists(spark, scoped_file) and unscoped_df.count() == 3


def test_materialize_step_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    def run_step():
        materialized_df = scratch.materialize(spark.range(3).coalesce(1))
        intermediate_files.extend(materialized_df.inputFiles())
        return materialized_df.where("id > 0")

    assert collect_sorted_rows(scratch.materialize_step(spark, run_step)) == [
        (1,),
        (2,),
    ]
    assert not files.exists(spark, intermediate_files[0])


def make_session_without_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_session_without_shared_folder(master))


def test_cluster_session_warns_when_checkpoint_dir_may_be_local():
    session = make_session_without_shared_folder("yarn")
    session.conf["spark.checkpoint.dir"] = "file:///scratch/"
    with pytest.warns(UserWarning, match="all executors share"):
        assert scratch.get_shared_folder(session) == "file:///scratch"


def test_local_session_does_not_require_checkpoint_dir():
    assert Path(
        scratch.get_shared_folder(make_session_without_shared_folder("local[2]"))
    ).is_dir()
