"""Predict the risk of a shipping delay at the time an order is placed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, rank

from tillstream.functions.clock import SECONDS_PER_DAY, utc_start_of_day
from tillstream.functions.measures import IS_PURCHASE, category_or_unknown
from tillstream.models.classifier import fit_classifier, base_rate, smoothed_log_odds
from tillstream.operators.orders import filter_status_updates
from tillstream.operators.skew import salted_join
from tillstream.scratch import materialize

# Delays are reported days late, so labels just before the cutoff are right-censored and understate
# the risk. The `unobserved` feature absorbs that bias in training and is 0 for scored orders.
_REPORTING_LAG_SECONDS = 4 * SECONDS_PER_DAY

_FEATURES = ("worst_category", "mean_category", "ln(items)", "unobserved")


def score_orders(events: DataFrame, cutoff_day: str) -> DataFrame:
    """Train on events before `cutoff_day` and predict a `risk` for orders placed from then on."""
    order_items = materialize(_aggregate_order_items(events, cutoff_day))
    train_df = order_items.filter("trains")
    category_stats = materialize(
        train_df.groupBy("category").agg(
            count("*").alias("orders"), count_if("known_delayed").alias("delays")
        )
    )
    category_log_odds = smoothed_log_odds("delays", "orders", "rate", 30)
    order_features = materialize(
        salted_join(order_items, category_stats, ["category"], "left")
        .withColumn("rate", base_rate(train_df, "known_delayed"))
        .groupBy(
            "order_id", "ordered_at", "delayed", "known_delayed", "trains", "unobserved"
        )
        .agg(
            expr(f"max({category_log_odds}) AS worst_category"),
            expr(f"sum(items * {category_log_odds}) / sum(items) AS mean_category"),
            F.sum("items").alias("items"),
        )
    )
    risk = fit_classifier(order_features.filter("trains"), _FEATURES, "known_delayed")
    scoring_df = order_features.filter("NOT trains")
    return scoring_df.select("order_id", "ordered_at", "delayed", risk.alias("risk"))


def _aggregate_order_items(events: DataFrame, cutoff_day: str) -> DataFrame:
    """Count `items` per order and category at order time, and add the order's delay labels."""
    time_rank = rank().over(Window.partitionBy("order_id").orderBy("ordered_at"))
    order_items = (
        events.filter(
            f"{IS_PURCHASE} AND order_id IS NOT NULL AND event_time IS NOT NULL"
        )
        .groupBy(
            "order_id",
            col("event_time").alias("ordered_at"),
            category_or_unknown().alias("category"),
        )
        .agg(count("*").alias("items"))
        .withColumn("moment", time_rank)
        .filter("moment = 1")
    )
    delays = (
        filter_status_updates(events)
        .filter("shipping_status = 'delayed'")
        .groupBy("order_id")
        .agg(F.min("event_time").alias("delayed_at"))
    )
    observed_fraction = (
        f"(unix_seconds(cut) - unix_seconds(ordered_at)) / {_REPORTING_LAG_SECONDS}"
    )
    return (
        order_items.join(delays, "order_id", "left")
        .withColumn("cut", utc_start_of_day(cutoff_day))
        .selectExpr(
            "order_id",
            "ordered_at",
            "category",
            "items",
            "delayed_at IS NOT NULL AS delayed",
            "(delayed_at < cut) IS TRUE AS known_delayed",
            "ordered_at < cut AS trains",
            f"if(ordered_at < cut, greatest(1 - {observed_fraction}, 0), 0) AS unobserved",
        )
    )
