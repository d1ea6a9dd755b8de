"""Approximate aggregations that use small, bounded memory per group."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.active_users import ActiveUserSketchStore
from tillstream.operators import sketches
from tillstream.operators.trends import filter_interactions
from tillstream.scratch import create_scratch_folder
from tillstream.sources.tables import read_table


def approx_product_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct shoppers and buyers per product.

    `events` is exact. `shoppers` and `buyers` come from HyperLogLog sketches, which are usually
    within 2%.
    """
    return sketches.product_reach(read_table(spark, tables, "shop_events"))


def approx_rolling_active_users(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative active users from stored daily sketches.

    Daily distinct counts are not additive, but sketches are mergeable, so longer periods do not
    rescan the events. One row per day with any activity.
    """
    sketch_store = ActiveUserSketchStore(
        spark, create_scratch_folder(spark, "sketches")
    )
    sketch_store.add(read_table(spark, tables, "shop_events"))
    return sketch_store.read()


def approx_lag_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate daily ingestion lag quantiles, to validate the watermark against observed delays.

    Counts and the maximum are exact. Each quantile is an observed lag with a rank error of at most
    0.02% of the day's events. Lag is negative when a producer's clock runs ahead.
    """
    return sketches.lag_quantiles(read_table(spark, tables, "shop_events"))


def approx_heavy_products(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy hitters: products with at least 0.5% of a day's interactions.

    There are no false negatives, and no product below 0.4% is returned. The error in `estimate` is
    at most 0.1% of the exact `day_total`. Memory use is independent of catalogue size.
    """
    return sketches.find_heavy_hitters(
        filter_interactions(read_table(spark, tables, "shop_events"))
    )


def approx_category_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the shopper overlap of each category pair, for cross-category campaigns.

    One row per pair, in byte order, with the union and intersection sizes. Errors are at most a
    few percent of `either_users`.
    """
    return sketches.category_overlap(read_table(spark, tables, "shop_events"))
