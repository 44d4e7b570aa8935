"""Tests for the command-line interface."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from askmill import Warehouse
from askmill.cli import main
from askmill.jobs import JOBS
from tests.support import collect_sorted_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_job_accepts_parameters_and_writes_result(spark, odd_folder, tmp_path):
    result_dir = str(tmp_path / "result")
    main(
        [
            "most_liked_questions",
            "--data-dir",
            odd_folder,
            "--n",
            "2",
            "--result-dir",
            result_dir,
        ]
    )
    assert pq.read_table(result_dir)["position"].to_pylist() == [1, 2]


def test_write_job_requires_output_dir(spark, odd_folder, tmp_path, capsys):
    command = [
        "stream_reply_parents",
        "--data-dir",
        odd_folder,
        "--files-per-batch",
        "1",
    ]
    with pytest.raises(SystemExit):
        main(command)
    main([*command, "--output-dir", str(tmp_path)])
    assert "parent_user_id" in capsys.readouterr().out
    assert len(Warehouse(spark, str(tmp_path)).folders("reply_parents")) == 2


def test_write_job_prints_output_table_paths(spark, odd_folder, tmp_path, capsys):
    options = ["--data-dir", odd_folder, "--output-dir", str(tmp_path)]
    main(["bulk_insert", *options])
    main(["user_save", *options, "--compact"])
    *_, line = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("users: ")
    ]
    users_table = pq.read_table(line.removeprefix("users: "))
    assert collect_sorted_rows(users_table) == collect_sorted_rows(
        Warehouse(spark, str(tmp_path))["users"]
    )
