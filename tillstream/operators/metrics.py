"""Daily sales metrics per product and category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, row_number

from tillstream.functions.measures import (
    purchase_amount,
    category_or_unknown,
    event_type_counts,
    percentage,
    round_to_cents,
    total,
    sum_units,
    units_sold,
)

# Event fields required by the metrics. The event id and event time are not used.
METRIC_FIELDS = ("event_type", "product_id", "category", "quantity", "unit_price")


def daily_totals(events: DataFrame, day: Column) -> DataFrame:
    """Aggregate batch or streaming events into unrounded totals per `day`, product and category.

    Events without a product are kept under a null `product_id`, so that a run can still count them.
    """
    return events.groupBy(
        day.alias("reference_date"),
        "product_id",
        category_or_unknown().alias("category"),
    ).agg(
        count("*").alias("events"),
        *event_type_counts(),
        sum_units(units_sold()).alias("units_sold"),
        total(purchase_amount()).alias("revenue"),
    )


def sum_totals_exprs() -> list[Column]:
    """Return the aggregate expressions that roll up `daily_totals` rows."""
    count_cols = ("events", "clicks", "add_to_cart", "purchases")
    return [
        *(F.sum(name).alias(name) for name in count_cols),
        sum_units("units_sold").alias("units_sold"),
        total("revenue").alias("revenue"),
    ]


def metrics_from_totals(totals: DataFrame) -> DataFrame:
    """Convert the output of `daily_totals` into the published metric rows."""
    return totals.filter("product_id IS NOT NULL").select(
        "product_id",
        "category",
        "clicks",
        "add_to_cart",
        "purchases",
        "units_sold",
        round_to_cents("revenue").alias("revenue"),
        percentage("purchases", "clicks").alias("conversion_rate_pct"),
        col("reference_date").cast("string"),
    )


def daily_product_metrics(events: DataFrame, day: Column) -> DataFrame:
    """Compute clicks, carts, purchases, units, revenue and conversion per day, product and category.

    Events are not deduplicated, and a product with only other event types gets a row of zeros.
    The conversion rate is based on events rather than shoppers, so it can exceed 100%.
    """
    return metrics_from_totals(daily_totals(events, day))


def revenue_sort_order() -> list[Column]:
    """Return the sort order of metric rows in reports."""
    return [desc("revenue"), asc("product_id"), asc("category")]


def top_products(metrics: DataFrame, limit: int = 50) -> DataFrame:
    """Return each day's top `limit` metric rows by revenue, with their rank as `position`."""
    # Spark keeps only `limit` rows per day in each task before it shuffles for this window.
    position = row_number().over(
        Window.partitionBy("reference_date").orderBy(*revenue_sort_order())
    )
    return metrics.withColumn("position", position).filter(col("position") <= limit)
