"""Shared fixtures for the Spark session, test data and store."""

import os
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from signalmill.session import build_session
from signalmill.sources.store import Store
from signalmill.sources.tables import read_table
from tests.odd_rows import EDGE_CASE_ROWS

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    # Use a zone with daylight saving time to verify that results don't depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Copy the smallest dataset with edge-case rows appended and return its directory."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for name, edge_case_rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
        )
        extended = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
        )
        pq.write_table(extended, tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.fixture(scope="session")
def learning_dir() -> str:
    """Return the directory of a dataset large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def table(spark, data_dir):
    return lambda name: read_table(spark, data_dir, name)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Simulate query plans for large data by disabling automatic broadcast joins and partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def broadcast_keys(monkeypatch) -> set[str]:
    """Record the broadcast join keys in the plans of all tables written during one test."""
    join_keys = set()
    original_write = DataFrameWriter.parquet

    def record_keys_and_write(writer: DataFrameWriter, path: str) -> None:
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        join_keys.update(
            re.findall(r"(\w+)#\d+", " ".join(re.findall("BroadcastHashJoin.*", plan)))
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_keys_and_write)
    return join_keys
