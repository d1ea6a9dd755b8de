"""Approximate aggregations using mergeable, bounded-size sketches.

User IDs are hashed before sketching because Spark's sketches ignore empty strings.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    theta_sketch_agg,
    unix_date,
    xxhash64,
)

from tillstream.functions.clock import millis_between, utc_date
from tillstream.functions.measures import IS_PURCHASE, IS_SHOPPING, category_or_unknown
from tillstream.operators.ordered import with_row_number
from tillstream.operators.skew import explode_range
from tillstream.scratch import materialize

# Sketches have 2**14 buckets, for a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14

USER_SKETCH_SCHEMA = "day DATE, users BINARY"


def product_reach(events: DataFrame) -> DataFrame:
    """Count `events` and estimate distinct `shoppers` and `buyers` per product."""
    approx_distinct_sql = (
        f"hll_sketch_estimate(hll_sketch_agg({{}}, {HLL_LG_CONFIG_K}))"
    )
    return (
        _get_shopper_events(events)
        .filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            count("*").alias("events"),
            expr(approx_distinct_sql.format("shopper")).alias("shoppers"),
            expr(approx_distinct_sql.format(f"if({IS_PURCHASE}, shopper, NULL)")).alias(
                "buyers"
            ),
        )
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active `users` per ingest `day`."""
    return (
        _get_shopper_events(events)
        .groupBy(utc_date("ingest_time").alias("day"))
        .agg(hll_sketch_agg("shopper", HLL_LG_CONFIG_K).alias("users"))
    )


def rolling_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct users from `daily_user_sketches`."""
    # The input has one row per day, so an unpartitioned window is safe.
    window = Window.orderBy("day_number")

    def estimate_users(start_offset: int) -> Column:
        merged_sketch = hll_union_agg("users").over(
            window.rangeBetween(start_offset, 0)
        )
        return hll_sketch_estimate(merged_sketch)

    return sketches.withColumn("day_number", unix_date("day")).select(
        "day",
        estimate_users(0).alias("users_1d"),
        estimate_users(-6).alias("users_7d"),
        estimate_users(Window.unboundedPreceding).alias("users_to_date"),
    )


def lag_quantiles(events: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Summarize ingestion lag per ingest day, with exact counts and approximate quantiles."""
    quantiles = f"percentile_approx(lag_ms, array(0.5, 0.95, 0.99), {math.ceil(1 / rank_error)})"
    return (
        events.filter("event_time IS NOT NULL")
        .withColumn("lag_ms", millis_between("event_time", "ingest_time"))
        .groupBy(utc_date("ingest_time").alias("day"))
        .agg(
            count("*").alias("events"),
            expr("count_if(lag_ms > 5000) AS over_5s"),
            *(
                expr(f"{quantiles}[{i}] AS p{pct}_ms")
                for i, pct in enumerate((50, 95, 99))
            ),
            F.max("lag_ms").alias("max_ms"),
        )
    )


def find_heavy_hitters(
    interactions: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find all products that account for at least `share` of an ingest day's interactions.

    The result may include false positives, but none below `share - tolerance`.
    """
    # A frequent-items sketch with n counters has an error of at most 3.5/n of the total.
    num_counters = math.ceil(3.5 / (tolerance / 2))
    cutoff = share - tolerance / 2
    return (
        interactions.groupBy(utc_date("ingest_time").alias("day"))
        .agg(
            expr(
                f"approx_top_k(product_id, {math.ceil(1 / cutoff)}, {num_counters}) AS heaviest"
            ),
            count("*").alias("day_total"),
        )
        .selectExpr("day", "inline(heaviest) AS (product_id, estimate)", "day_total")
        .filter(col("estimate") >= cutoff * col("day_total"))
    )


def category_overlap(events: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of shoppers for each pair of categories.

    Events are aggregated to one theta sketch per category. Pairs are then generated from the
    categories' row numbers and joined back to their two sketches.
    """
    category_sketches = materialize(
        _get_shopper_events(events)
        .filter("product_id IS NOT NULL")
        .groupBy(category_or_unknown().alias("category"))
        .agg(theta_sketch_agg("shopper", HLL_LG_CONFIG_K).alias("users"))
    )
    numbered = materialize(with_row_number(category_sketches, [], ["category"]))
    sketches_a, sketches_b = (
        numbered.toDF(f"category_{side}", f"users_{side}", f"position_{side}")
        for side in "ab"
    )
    pairs = explode_range(
        sketches_b.select("position_b"), "position_b - 1", "position_a"
    )
    return (
        pairs.join(sketches_a, "position_a")
        .join(sketches_b, "position_b")
        .selectExpr(
            "category_a",
            "category_b",
            f"theta_sketch_estimate(theta_union(users_a, users_b, {HLL_LG_CONFIG_K})) AS either_users",
            "theta_sketch_estimate(theta_intersection(users_a, users_b)) AS shared_users",
        )
        .withColumn("shared_users", least("shared_users", "either_users"))
    )


def _get_shopper_events(events: DataFrame) -> DataFrame:
    shopping_events = events.filter(f"{IS_SHOPPING} AND user_id IS NOT NULL")
    return shopping_events.withColumn("shopper", xxhash64("user_id"))
