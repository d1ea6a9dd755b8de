"""Approximate active user counts over any period, from one stored HyperLogLog sketch per day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hll_union_agg

from tillstream.operators.sketches import (
    USER_SKETCH_SCHEMA,
    daily_user_sketches,
    rolling_active_users,
)
from tillstream.sources.keyed_table import KeyedTable


class ActiveUserSketchStore:
    """A table of daily HLL sketches of active users, keyed by day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._sketches = KeyedTable(spark, path, USER_SKETCH_SCHEMA, ["day"])

    def add(self, events_df: DataFrame) -> None:
        """Merge events into their daily sketches. This operation is idempotent."""
        combined_df = daily_user_sketches(events_df).unionByName(self._sketches.read())
        self._sketches.upsert(
            combined_df.groupBy("day").agg(hll_union_agg("users").alias("users"))
        )

    def read(self) -> DataFrame:
        """Return daily, rolling seven-day and cumulative active user counts for each day."""
        return rolling_active_users(self._sketches.read())
