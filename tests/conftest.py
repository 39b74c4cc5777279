"""Fixtures for the shared Spark session, the sample tables and forcing large-scale code paths."""

import os
import re
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from assaygrid.session import (
    MAX_VECTORS_PER_BLOCK,
    MAX_BROADCAST_BYTES,
    MAX_DIRECT_SEARCHES,
    MAX_ROWS_PER_KEY,
    build_session,
)
from tests.support import open_database, get_physical_plan, settings

_LARGE_SCALE_CONFIG = {
    MAX_BROADCAST_BYTES.setting: "0",
    MAX_ROWS_PER_KEY.setting: "20",
    MAX_VECTORS_PER_BLOCK.setting: "16",
    MAX_DIRECT_SEARCHES.setting: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="the folder of TEST_DATA_DIR to test on"
    )
    parser.addoption(
        "--thorough", action="store_true", help="also use awkward and empty tables"
    )
    parser.addoption(
        "--as-if-large", action="store_true", help="never broadcast; split all keys"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[4, 2]",
        "spark.driver.memory": "6g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.log.level": "OFF",
    }
    if pytestconfig.getoption("--as-if-large", False):
        spark_conf |= _LARGE_SCALE_CONFIG
    session = build_session("assaygrid-tests", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(pytestconfig) -> str:
    """Return the path to the sample tables."""
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / pytestconfig.getoption("--tables", "sf0.01")
    )


@pytest.fixture(scope="session")
def database(tables):
    """Return a DuckDB connection to the sample tables."""
    return open_database(tables)


@pytest.fixture(autouse=True)
def scalable_steps(monkeypatch):
    """Fail any test that checkpoints a plan with a cross join, nested loop or row-wise UDF."""
    original_checkpoint = DataFrame.checkpoint

    def check_plan_and_checkpoint(df):
        assert not re.search(
            "CartesianProduct|NestedLoop|BatchEvalPython", get_physical_plan(df)
        )
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", check_plan_and_checkpoint)


@pytest.fixture
def plans_run(monkeypatch) -> list[str]:
    """Record the physical plan of every DataFrame that a test checkpoints, writes or collects."""
    plans = []

    def record_plan(action):
        def wrapper(df, *args):
            plans.append(get_physical_plan(df))
            return action(df, *args)

        return wrapper

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(DataFrame, name, record_plan(getattr(DataFrame, name)))
    monkeypatch.setattr(DataFrame, "write", property(record_plan(DataFrame.write.fget)))
    return plans


@pytest.fixture
def as_if_large(spark):
    """Force the large-scale code paths: salted joins, split groups and many small blocks."""
    with settings(spark, _LARGE_SCALE_CONFIG):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test once with the default config and once with the large-scale config."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
