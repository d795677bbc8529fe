"""Shared fixtures for a small local Spark session and the test data directories."""

import os
import threading
from pathlib import Path

import pytest

from paygrain.operators.skew import MAX_GROUP_ROWS_SETTING
from paygrain.operators.staging import CHECKPOINT_SETTING
from paygrain.session import local_session
from tests.tables import EdgeCaseTables, write_tables

# Force small inputs through the large-table code paths: skewed groups, multiple partitions, no broadcast joins.
LARGE_SCALE_SETTINGS = {
    MAX_GROUP_ROWS_SETTING: "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
EXECUTOR_LOSS_INTERVAL_SECONDS = 0.7
MAX_EXECUTOR_LOSSES = 12


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        CHECKPOINT_SETTING: str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.ui.retainedExecutions": "10",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.driver.memory": "4g",
    }
    session = local_session(3, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    for key, value in LARGE_SCALE_SETTINGS.items():
        configure(key, value)


@pytest.fixture
def losing_shuffle_output(spark):
    """Simulate executor loss by periodically dropping shuffle output during a test."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        for _ in range(MAX_EXECUTOR_LOSSES):
            if stop_event.wait(EXECUTOR_LOSS_INTERVAL_SECONDS):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseTables(seed=1).all()
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
