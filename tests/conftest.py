import os
from pathlib import Path

import pytest

from askmill import build_session
from tests.odd_data import generate_edge_case_tables, write_multi_file_tables
from tests.support import (
    LARGE_TABLE_SETTINGS,
    salt_small_tables,
    override_settings,
    write_tables,
)

# The tests run thousands of jobs too small to benefit from the JVM's optimizing compiler or large
# memory pages. Hadoop also spawns a process for every local file, including checksum files.
TEST_SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        " -Djdk.lang.Process.launchMechanism=vfork"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))
    }
    session = build_session("local[*]", TEST_SPARK_SETTINGS | checkpoint_settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory with sample data at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths on small tables: no broadcasts, many tasks, salted joins."""
    with override_settings(spark, LARGE_TABLE_SETTINGS), salt_small_tables():
        yield


@pytest.fixture(scope="session")
def odd():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_folder(odd, tmp_path_factory):
    return write_multi_file_tables(tmp_path_factory.mktemp("odd"), odd, 2)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
