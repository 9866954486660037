import os
import threading
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.made_up import write_edge_case_tables
from touchline.plans.warehouse import Warehouse
from touchline.session import configure


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -Xms3g -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # A large UTC offset plus daylight saving time exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure(session)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def vanishing_shuffles(spark):
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    executor_id = spark.sparkContext.getConf().get("spark.executor.id")
    stop_event = threading.Event()

    def drop_shuffle_outputs() -> None:
        for _ in range(30):
            if not stop_event.wait(0.15):
                tracker.removeOutputsOnExecutor(executor_id)

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a small edge-case data directory with nulls, duplicates, ties, hot keys and malformed files."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)
