"""Merging of overlapping or nearby time intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from tillstream.functions.clock import MICROS_PER_SECOND


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    gap_seconds: int = 0,
) -> DataFrame:
    """Merge the (`start`, `end`) rows of each key that are at most `gap_seconds` apart.

    Returns the keys, the merged `start` and `end`, and the aggregates in `agg_exprs`. Each key is
    sorted in a single task, so callers should pre-aggregate to a few rows per time period.
    """
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = expr(
        f"unix_micros(start) - unix_micros(_reach) > {gap_seconds * MICROS_PER_SECOND}"
    )
    return (
        intervals.withColumn("_reach", prev_max_end)
        .withColumn("_merged", count_if(is_new_interval).over(window_spec))
        .groupBy(*keys, "_merged")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *agg_exprs)
        .drop("_merged")
    )
