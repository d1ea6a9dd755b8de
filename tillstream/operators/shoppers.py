"""Shopper behavior: funnels, cart abandonment, attribution, retention and sessionization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tillstream.functions.clock import (
    millis_between,
    epoch_period_index,
    utc_week_start,
)
from tillstream.functions.measures import (
    IS_CART,
    IS_CLICK,
    IS_PURCHASE,
    IS_SHOPPING,
    line_amount,
    purchase_amount,
    count_where,
    round_to_cents,
    total,
    sum_units,
)
from tillstream.operators.intervals import merge_intervals
from tillstream.operators.ordered import last_before, with_lookbacks
from tillstream.operators.skew import salted_join

_SESSION_PRODUCT_KEYS = ["session_id", "product_id"]


def session_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per product at each stage of the ordered click, cart, purchase funnel."""
    valid_events = events.dropna(subset=[*_SESSION_PRODUCT_KEYS, "event_time"])
    clicked_sessions = (
        valid_events.filter(f"{IS_CLICK} OR {IS_PURCHASE}")
        .groupBy(*_SESSION_PRODUCT_KEYS)
        .agg(
            expr(f"min(event_time) FILTER (WHERE {IS_CLICK}) AS first_click"),
            expr(f"max(event_time) FILTER (WHERE {IS_PURCHASE}) AS last_purchase"),
        )
        .filter("first_click IS NOT NULL")
    )
    carts = valid_events.filter(IS_CART).select(
        *_SESSION_PRODUCT_KEYS, "event_time", "arrival_id"
    )
    carted_sessions = (
        salted_join(carts, clicked_sessions, _SESSION_PRODUCT_KEYS)
        .filter("event_time >= first_click")
        .groupBy(*_SESSION_PRODUCT_KEYS)
        .agg(expr("count_if(event_time <= last_purchase) > 0 AS purchased"))
    )
    return (
        clicked_sessions.unionByName(carted_sessions, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            count("first_click").alias("clicked_sessions"),
            count("purchased").alias("carted_sessions"),
            count_if("purchased").alias("purchased_sessions"),
        )
        .selectExpr("*", "purchased_sessions / clicked_sessions AS funnel_rate")
    )


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Count and value the cart events with no subsequent purchase, per session and product."""
    valid_events = events.dropna(subset=[*_SESSION_PRODUCT_KEYS, "event_time"])
    last_purchases = (
        valid_events.filter(IS_PURCHASE)
        .groupBy(*_SESSION_PRODUCT_KEYS)
        .agg(F.max("event_time").alias("last_purchase"))
    )
    carts = valid_events.filter(IS_CART).select(
        *_SESSION_PRODUCT_KEYS, "event_time", "quantity", "unit_price", "arrival_id"
    )
    return (
        salted_join(carts, last_purchases, _SESSION_PRODUCT_KEYS, "left")
        .filter("last_purchase IS NULL OR event_time > last_purchase")
        .groupBy(*_SESSION_PRODUCT_KEYS)
        .agg(
            count("*").alias("carts"),
            sum_units("quantity").alias("units"),
            round_to_cents(total(line_amount())).alias("cart_value"),
            F.max("event_time").alias("last_cart_time"),
        )
    )


def attribute_purchases(events: DataFrame) -> DataFrame:
    """Attribute each purchase to the user's last click on the product up to that time, if any."""
    has_keys = (
        "user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL"
    )
    valid_events = events.filter(
        f"({IS_CLICK} OR {IS_PURCHASE}) AND {has_keys}"
    ).selectExpr(
        "user_id",
        "product_id",
        "event_time",
        "arrival_id",
        "session_id",
        f"{IS_PURCHASE} AS buys",
    )
    # Clicks sort before purchases with the same timestamp, so they are eligible for attribution.
    with_last_click = with_lookbacks(
        valid_events,
        ["user_id", "product_id"],
        ["event_time", "buys", "arrival_id"],
        click=last_before("if(buys, NULL, struct(arrival_id, event_time, session_id))"),
    )
    attributed = with_last_click.filter("buys").select(
        "arrival_id",
        col("click.arrival_id").alias("click_arrival_id"),
        millis_between("click.event_time", "event_time").alias("wait_ms"),
        expr(
            "nvl2(click, (click.session_id = session_id) IS TRUE, NULL) AS same_session"
        ),
    )
    unattributable = events.filter(f"{IS_PURCHASE} AND NOT ({has_keys})").select(
        "arrival_id"
    )
    return attributed.unionByName(unattributable, allowMissingColumns=True)


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute active users, buyers and retention by first active week and weeks elapsed."""
    user_weeks = (
        events.filter(f"{IS_SHOPPING} AND user_id IS NOT NULL")
        .groupBy("user_id", utc_week_start("ingest_time").alias("week"))
        .agg(expr(f"any({IS_PURCHASE}) AS bought"))
    )
    cohort_weeks = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS weeks_since")
        )
        .agg(count("*").alias("active_users"), count_if("bought").alias("buyers"))
    )
    # Every user is active in their first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_weeks.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        "active_users",
        "buyers",
        "active_users / cohort_size AS retention",
    )


def build_partial_visits(events: DataFrame, idle_seconds: int) -> DataFrame:
    """Pre-aggregate each user's activity into tumbling windows of `idle_seconds`.

    No gap within a window can exceed the idle timeout, so each row belongs to a single visit.
    """
    return (
        events.filter(
            f"{IS_SHOPPING} AND user_id IS NOT NULL AND event_time IS NOT NULL"
        )
        .groupBy(
            "user_id", epoch_period_index("event_time", idle_seconds).alias("period")
        )
        .agg(
            F.min("event_time").alias("start"),
            F.max("event_time").alias("end"),
            count("*").alias("events"),
            count_where(IS_PURCHASE).alias("purchases"),
            total(purchase_amount()).alias("revenue"),
        )
        .drop("period")
    )


def merge_visits(partial_visits: DataFrame, idle_seconds: int) -> DataFrame:
    """Merge each user's visits that are at most `idle_seconds` apart.

    Accepts the output of `build_partial_visits` as well as previously merged visits.
    """
    agg_exprs = [F.sum(name).alias(name) for name in ("events", "purchases")]
    agg_exprs.append(total("revenue").alias("revenue"))
    return merge_intervals(partial_visits, ["user_id"], agg_exprs, idle_seconds)
