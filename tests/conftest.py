import os
import uuid

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import spark_partition_id

from tests.awkward_tables import write_edge_case_tables
from tillstream.operators.skew import MIN_HOT_ROWS_KEY, HotKeys
from tillstream.session import overriding

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[8]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        # Results must not depend on the session time zone, so use a half-hour offset with DST.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        # Fail on codegen errors instead of falling back to slower interpreted execution.
        .config("spark.sql.codegen.fallback", "false")
        # The tests run many tiny jobs, so tune for low startup overhead.
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def small_keys_are_hot(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    with overriding(spark, {MIN_HOT_ROWS_KEY: "8"}):
        yield


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large-data plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(spark, settings):
        yield


@pytest.fixture
def join_shares(monkeypatch, small_keys_are_hot, plain_shuffles):
    """Record the largest partition's share of rows for each skew-aware join, by join keys."""
    max_partition_shares = {}
    original_join = HotKeys.join

    def instrumented_join(hot_keys, *args):
        joined_df = original_join(hot_keys, *args)
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        max_partition_shares[" ".join(hot_keys.keys)] = max(partition_sizes) / sum(
            partition_sizes
        )
        return joined_df

    monkeypatch.setattr(HotKeys, "join", instrumented_join)
    return max_partition_shares


@pytest.fixture
def database():
    """Return a unique database name for the test."""
    return f"test_{uuid.uuid4().hex}"
