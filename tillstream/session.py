"""Helpers for creating Spark sessions, sizing shuffles and temporarily overriding configuration."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_MIN_ROWS_PER_TASK = 15_000
_MAX_ROWS_PER_TASK = 500_000


def build_session(app_name: str, *, hive_catalog: bool = False) -> SparkSession:
    """Build the CLI's Spark session; master, memory and the like come from `spark-submit`."""
    settings = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    return (builder.enableHiveSupport() if hive_catalog else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks as threads in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def estimate_shuffle_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate the shuffle partitions for `row_count` rows, where adaptive execution cannot.

    Small shuffles get few partitions to avoid underused tasks. The result is capped at the
    session's shuffle partition setting.
    """
    parallelism = min(
        math.ceil(row_count / _MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return min(
        max(parallelism, math.ceil(row_count / _MAX_ROWS_PER_TASK), 2),
        get_shuffle_partitions(spark),
    )


def create_isolated_session(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with this one's config plus `overrides`, without affecting other threads."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | dict(overrides)).items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


@contextmanager
def overriding(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Override session config within a `with` block and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
