"""Shared pytest fixtures for the Spark session and input tables."""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from salesflow.session import build_session
from tests import awkward
from tests.brute_force import Tables
from tests.support import load_stored_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="tables to check the jobs on: awkward (the default), awkward-SEED, crowded, empty, "
        "or a folder in TEST_DATA_DIR such as sf0.01; may be repeated",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables", None) or ["awkward"]
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a half-hour UTC offset and DST to catch time zone dependencies."""
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory):
    """Provide input tables for comparing jobs with their brute-force reference implementations."""
    kind, _, seed = request.param.partition("-")
    if kind not in ("awkward", "crowded", "empty"):
        return load_stored_tables(request.param)
    rows_by_table = {} if kind == "empty" else awkward.generate_tables(int(seed or 1))
    rows_by_table = (
        awkward.add_skew(rows_by_table) if kind == "crowded" else rows_by_table
    )
    return Tables(awkward.write(tmp_path_factory.mktemp(kind), rows_by_table))


@pytest.fixture(scope="session")
def sample():
    """Load stored tables large enough for model training."""
    return load_stored_tables("sf0.01")


@pytest.fixture
def database(spark, monkeypatch):
    """Mock JDBC reads and writes with temporary views and record read partitioning arguments."""
    partition_specs = []

    def mock_read_jdbc(_reader, _url, table, *partitioning, properties):
        partition_specs.extend([partitioning] if partitioning else [])
        return spark.sql(f"SELECT * FROM {table}")

    def mock_write_jdbc(writer, _url, table, _mode, _properties):
        df = writer._df
        df = df.union(spark.table(table)) if spark.catalog.tableExists(table) else df
        spark.createDataFrame(df.toArrow(), df.schema).createOrReplaceTempView(table)

    monkeypatch.setattr(DataFrameReader, "jdbc", mock_read_jdbc)
    monkeypatch.setattr(DataFrameWriter, "jdbc", mock_write_jdbc)
    return partition_specs
