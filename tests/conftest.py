"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from kerbstone.operators import joins, order_statistics, reshaping
from kerbstone.runtime import snapshots
from tests import awkward_tables

# The test tables are too small for the optimising JIT compiler to pay off.
_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a time zone that skipped a calendar day and a locale with unusual casing rules."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.session.timeZone", "Pacific/Apia")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Duser.language=tr -Duser.country=TR {_FAST_JIT_OPTIONS}",
        )
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and tuples, or scalars for a single column."""

    def create_df(schema, records):
        rows = [
            record if isinstance(record, tuple) else (record,) for record in records
        ]
        return snapshots.create_local_table(spark, rows, schema).rows

    return create_df


@pytest.fixture(scope="session")
def sample_dir():
    """Return the supplied dataset's directory at a scale factor that includes every type of data quality issue."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """Return the supplied dataset's directory at the smallest scale factor."""
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small tables of edge-case values and return their directory."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write an empty version of each table and return their directory."""
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), n_rows=0)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the large-table code paths."""
    monkeypatch.setattr(snapshots, "FETCH_ROWS", 4)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(order_statistics, "FINE_BUCKETS", 4)
    monkeypatch.setattr(reshaping, "REPEAT_CHUNK_ROWS", 3)


def _get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the data folder {scale_factor}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
