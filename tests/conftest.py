"""Fixtures for a shared Spark session and for sample, edge-case and empty input tables."""

import pytest

from lectern.session import open_session
from lectern.sources.schemas import TABLES
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import DiskUsageTracker, sample_data_path, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = open_session(
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            # The default page is many megabytes, which every task clears before its first row.
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST exposes any conversion away from timezone-naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, ()))


@pytest.fixture(params=["sample", "odd", "empty"])
def data(request):
    return request.getfixturevalue(request.param)


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks, as Spark does when their executor is lost."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.fixture
def losses(spark, monkeypatch):
    """Simulate executor loss after every checkpoint and collect, recording each call's result."""
    df_class, results = type(spark.range(0)), []

    def with_executor_loss(action):
        def wrapper(df):
            results.append(action(df))
            simulate_executor_loss(spark)
            return results[-1]

        return wrapper

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(df_class, name, with_executor_loss(getattr(df_class, name)))
    return results


@pytest.fixture
def disk(spark, monkeypatch):
    """Measure new scratch files after every checkpoint, before any of them are cleaned up."""
    df_class = type(spark.range(0))
    tracker = DiskUsageTracker(spark)
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_measure(df):
        checkpointed = original_checkpoint(df)
        tracker.now()
        return checkpointed

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_measure)
    return tracker
