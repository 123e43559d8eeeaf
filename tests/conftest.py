import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from reelmerge import workspace
from tests import awkward_data, support


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session configs for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings) -> None:
    """Disable AQE partition coalescing so small datasets span multiple partitions, as large ones would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def stored_rows(monkeypatch, tmp_path):
    """Return a function that counts the rows the test has written to intermediate tables so far."""
    monkeypatch.setattr(
        workspace,
        "new_folder",
        lambda spark, label: f"{tmp_path}/stored/{label}-{uuid.uuid4().hex}",
    )
    return lambda: sum(
        pq.read_metadata(path).num_rows for path in tmp_path.glob("stored/*/*.parquet")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return support.write_data_dir(
        tmp_path_factory.mktemp("awkward"), awkward_data.TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return support.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def check(spark, tmp_path):
    """Return a function that runs a job on the given input tables and asserts that it produces the expected rows."""

    def assert_job_output(job, tables: dict[str, list], expected: list[tuple]) -> None:
        support.assert_same_rows(
            job(spark, support.write_data_dir(tmp_path, tables)), expected
        )

    return assert_job_output
