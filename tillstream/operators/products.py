"""Product-level price and demand analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from tillstream.functions.clock import SECONDS_PER_HOUR, epoch_period_index
from tillstream.functions.measures import (
    IS_CART,
    IS_PURCHASE,
    line_amount,
    category_or_unknown,
    round_to_cents,
    total,
)
from tillstream.operators.ordered import last_before, with_lookbacks, sum_before
from tillstream.scratch import materialize


def price_periods(events: DataFrame) -> DataFrame:
    """Build each product's SCD Type 2 price history from carts and purchases, by event time."""
    order_cols = ["event_time", "arrival_id"]
    observations = (
        events.filter(f"{IS_CART} OR {IS_PURCHASE}")
        .select("product_id", *order_cols, "unit_price")
        .dropna()
    )
    changes = materialize(
        with_lookbacks(
            observations,
            ["product_id"],
            order_cols,
            earlier_price=last_before("unit_price"),
            seen_before=sum_before("1"),
        ).filter("NOT unit_price <=> earlier_price")
    )
    # Each period is emitted by the price change that ends it. A sentinel row, sorted after all
    # changes, emits the final open period.
    sentinel_rows = observations.groupBy("product_id").agg(
        F.max("event_time").alias("event_time"),
        F.max("arrival_id").alias("arrival_id"),
        count("*").alias("seen_before"),
    )
    period_ends = with_lookbacks(
        changes.unionByName(sentinel_rows, allowMissingColumns=True),
        ["product_id"],
        [*order_cols, "unit_price IS NULL"],
        version=sum_before("1"),
        opening=last_before("struct(unit_price, event_time, seen_before)"),
    )
    return period_ends.filter("version IS NOT NULL").selectExpr(
        "product_id",
        "version",
        "opening.unit_price",
        "opening.event_time AS valid_from",
        "nvl2(unit_price, event_time, NULL) AS valid_to",
        "seen_before - coalesce(opening.seen_before, 0) AS observations",
    )


def audit_price_list(events: DataFrame, price_list: DataFrame) -> DataFrame:
    """Reconcile purchases against the price list, with one row per sold or listed product.

    Reports whether the product is listed, its category mismatches and its sales below list price.
    """
    sales = (
        events.filter(f"{IS_PURCHASE} AND product_id IS NOT NULL")
        .groupBy("product_id", category_or_unknown().alias("category"), "unit_price")
        .agg(
            count("*").alias("purchases"),
            expr("sum(quantity :: DECIMAL(20)) AS quantity"),
        )
    )
    listings = price_list.select(
        "product_id", category_or_unknown().alias("listed_category"), "list_price"
    )
    discount = line_amount("if(unit_price < list_price, list_price - unit_price, NULL)")
    return (
        sales.join(listings, "product_id", "left")
        .unionByName(listings, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            expr("count(listed_category) > 0 AS listed"),
            expr("coalesce(sum(purchases), 0) AS purchases"),
            expr(
                "sum(if(category != listed_category, purchases, 0)) AS category_mismatches"
            ),
            expr("sum(if(unit_price < list_price, purchases, 0)) AS below_list"),
            round_to_cents(total(discount)).alias("discount"),
        )
    )


def detect_demand_spikes(
    interactions: DataFrame,
    baseline_hours: int = 24,
    min_count: int = 10,
    deviations: int = 3,
) -> DataFrame:
    """Find hours where a product's z-score against its trailing baseline exceeds `deviations`.

    Given n baseline hours with sum s and sum of squares q, a count c is a spike if
    n*c - s > deviations * sqrt(n*q - s*s). Both sides are squared to use exact integer arithmetic.
    """
    hourly_counts = interactions.groupBy(
        "product_id", epoch_period_index("event_time", SECONDS_PER_HOUR).alias("hour")
    ).count()
    baseline = (
        Window.partitionBy("product_id")
        .orderBy("hour")
        .rangeBetween(-baseline_hours, -1)
    )
    count_type = "DECIMAL(15, 0)"
    count_squared = expr(f"CAST(count AS {count_type}) * CAST(count AS {count_type})")
    return (
        hourly_counts.select(
            "*",
            coalesce(F.sum("count").over(baseline), lit(0))
            .cast(count_type)
            .alias("total"),
            coalesce(F.sum(count_squared).over(baseline), lit(0)).alias("squares"),
        )
        .filter(col("count") >= min_count)
        .selectExpr(
            "*",
            f"{baseline_hours} * count - total AS excess",
            f"{baseline_hours} * squares - total * total AS spread",
        )
        .filter(f"excess > 0 AND excess * excess > {deviations**2} * spread")
        .selectExpr(
            "product_id",
            f"timestamp_seconds(hour * {SECONDS_PER_HOUR}) AS hour_start",
            "count",
            f"double(total) / {baseline_hours} AS baseline_mean",
            f"sqrt(spread) / {baseline_hours} AS baseline_stddev",
        )
    )
