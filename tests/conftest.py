import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from staylytics.session import build_session
from staylytics.sources.exports import ExportSource
from staylytics.sources.warehouse import Warehouse
from tests.builders import write_tables
from tests.plan_checks import physical_plan


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    }
    session = build_session(
        "staylytics-tests", settings | {"spark.ui.showConsoleProgress": "false"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """About 50 properties and 12,000 reservations."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def exports(spark, tmp_path):
    """Return a factory that writes rows to an export directory. Omitted tables are empty."""
    return lambda **tables: ExportSource(
        spark, write_tables(tmp_path / "input", **tables)
    )


@pytest.fixture
def open_warehouse(spark, tmp_path):
    """Return a factory that reopens the test's warehouse, as a new job would."""
    return lambda seed=None, name="warehouse": Warehouse(
        spark, str(tmp_path / name), seed
    )


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that the test checkpoints or writes."""
    captured_plans = []
    checkpoint = DataFrame.checkpoint
    write = DataFrame.write.fget

    def capture_plan(action):
        def wrapper(df: DataFrame):
            captured_plans.append(physical_plan(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(DataFrame, "checkpoint", capture_plan(checkpoint))
    monkeypatch.setattr(DataFrame, "write", property(capture_plan(write)))
    return captured_plans


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def spread_out(configure):
    """Disable automatic broadcast joins and AQE partition coalescing so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
