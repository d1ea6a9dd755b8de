"""Order and shipment aggregations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    lag,
    lead,
    lit,
    product,
)

from tillstream.functions.clock import hours_between, utc_date
from tillstream.functions.measures import (
    IS_PURCHASE,
    IS_SHIPMENT,
    MONEY_TYPE,
    purchase_amount,
    category_or_unknown,
    total,
)
from tillstream.operators.ordered import last_before, with_lookbacks, with_row_number
from tillstream.operators.skew import salted_join
from tillstream.scratch import materialize

# Structs compare field by field, so max() returns the latest update even if it arrived out of order.
STATUS_UPDATE_STRUCT = "struct(event_time, arrival_id, shipping_status)"
STATUS_UPDATE_TYPE = (
    "STRUCT<event_time: TIMESTAMP, arrival_id: BIGINT, shipping_status: STRING>"
)
IS_STATUS_UPDATE = (
    f"{IS_SHIPMENT} AND event_time IS NOT NULL AND shipping_status IS NOT NULL"
)

LEDGER_SCHEMA = f"""
    order_id STRING, purchases BIGINT, ordered_at TIMESTAMP, order_value {MONEY_TYPE},
    last_update {STATUS_UPDATE_TYPE}"""


def filter_order_events(events: DataFrame) -> DataFrame:
    """Return purchases and shipment updates with a non-null order ID."""
    return events.filter(f"({IS_PURCHASE} OR {IS_SHIPMENT}) AND order_id IS NOT NULL")


def filter_status_updates(events: DataFrame) -> DataFrame:
    """Return shipment updates with a non-null order ID, event time and status."""
    return events.filter(f"{IS_STATUS_UPDATE} AND order_id IS NOT NULL")


def to_ledger_entries(events: DataFrame) -> DataFrame:
    """Convert each order event to a row matching `LEDGER_SCHEMA`."""
    return filter_order_events(events).select(
        "order_id",
        expr(f"bigint({IS_PURCHASE}) AS purchases"),
        expr(f"if({IS_PURCHASE}, event_time, NULL) AS ordered_at"),
        purchase_amount().alias("order_value"),
        expr(f"if({IS_STATUS_UPDATE}, {STATUS_UPDATE_STRUCT}, NULL) AS last_update"),
    )


def aggregate_ledger(entries: DataFrame) -> DataFrame:
    """Aggregate any mix of raw and previously aggregated ledger entries to one row per order."""
    return entries.groupBy("order_id").agg(
        F.sum("purchases").alias("purchases"),
        F.min("ordered_at").alias("ordered_at"),
        total("order_value").alias("order_value"),
        F.max("last_update").alias("last_update"),
    )


def shipment_status(events: DataFrame) -> DataFrame:
    """Return each order's latest status, update count and whether it was ever delayed."""
    return (
        filter_status_updates(events)
        .groupBy("order_id")
        .agg(
            expr(f"max({STATUS_UPDATE_STRUCT}).shipping_status AS shipping_status"),
            F.max("event_time").alias("status_time"),
            count("*").alias("updates"),
            expr("any(shipping_status = 'delayed') AS ever_delayed"),
        )
    )


def delivery_times(events: DataFrame) -> DataFrame:
    """Compute order, delay and delivery counts and exact delivery percentiles per order date."""
    orders = materialize(_compute_order_outcomes(events).drop("placed_at"))
    daily_counts = orders.groupBy("order_date").agg(
        count("*").alias("orders"),
        count_if("delayed").alias("delayed"),
        count("hours").alias("delivered"),
    )
    # Spark's exact percentile would hold all of a day's values in one task's memory.
    ranked = with_row_number(
        orders.filter("hours IS NOT NULL"), ["order_date"], ["hours", "order_id"]
    )
    percentile_ranks = daily_counts.selectExpr(
        "*",
        """stack(2, 'median', (delivered + 1) div 2,
                    'p90', (9 * delivered + 9) div 10) AS (percentile, position)""",
    )
    return (
        percentile_ranks.join(
            ranked.drop("delayed"), ["order_date", "position"], "left"
        )
        .groupBy(*daily_counts.columns)
        .agg(
            expr("max(hours) FILTER (WHERE percentile = 'median') AS median_hours"),
            expr("max(hours) FILTER (WHERE percentile = 'p90') AS p90_hours"),
        )
    )


def delivery_curves(events: DataFrame) -> DataFrame:
    """Estimate the cumulative share of orders delivered, per category and hour since ordering.

    Using only delivered orders would understate delivery times, since slow orders are still in
    transit. This uses the Kaplan-Meier estimator: open orders are right-censored at the latest
    ingest time and count as at risk (`waiting`) until then. An order counts in every category it
    contains. Only hours with a delivery are returned, with the share as of the end of that hour.
    """
    categories = (
        events.filter(f"{IS_PURCHASE} AND order_id IS NOT NULL")
        .select("order_id", category_or_unknown().alias("category"))
        .distinct()
    )
    censored_hours = greatest(hours_between("placed_at", "last_arrival"), lit(0))
    hourly_outcomes = (
        _compute_order_outcomes(events)
        .join(categories, "order_id")
        .withColumn("last_arrival", events.select(F.max("ingest_time")).scalar())
        .groupBy("category", floor(coalesce("hours", censored_hours)).alias("hour"))
        .agg(count("*").alias("orders"), count("hours").alias("delivered"))
    )
    # Window partitions stay small: one row per hour, regardless of a category's order volume.
    window = Window.partitionBy("category")
    survival = product(1 - col("delivered") / col("waiting")).over(
        window.orderBy("hour")
    )
    return (
        hourly_outcomes.withColumn(
            "waiting", F.sum("orders").over(window.orderBy(desc("hour")))
        )
        .filter("delivered > 0")
        .select("category", "hour", "waiting", "delivered")
        .withColumn("delivered_share", 1 - survival)
    )


def _compute_order_outcomes(events: DataFrame) -> DataFrame:
    """Compute `delayed` and `hours` to delivery per order, ignoring updates before placement."""
    placed_orders = (
        events.filter(
            f"{IS_PURCHASE} AND order_id IS NOT NULL AND event_time IS NOT NULL"
        )
        .groupBy("order_id")
        .agg(F.min("event_time").alias("placed_at"))
    )
    updates = (
        filter_status_updates(events)
        .filter("shipping_status IN ('delayed', 'delivered')")
        .select("order_id", "event_time", "shipping_status", "arrival_id")
    )
    valid_updates = salted_join(updates, placed_orders, ["order_id"]).filter(
        "event_time >= placed_at"
    )
    delivered_at = "min(event_time) FILTER (WHERE shipping_status = 'delivered')"
    return (
        placed_orders.unionByName(valid_updates, allowMissingColumns=True)
        .groupBy("order_id", "placed_at")
        .agg(
            utc_date("placed_at").alias("order_date"),
            expr("any(shipping_status = 'delayed') AS delayed"),
            hours_between("placed_at", delivered_at).alias("hours"),
        )
    )


def status_transitions(events: DataFrame) -> DataFrame:
    """Compute the frequency and duration of each transition between shipping statuses.

    Duration is measured from a status's first update; consecutive duplicates do not reset it.
    """
    order_cols = ["event_time", "arrival_id"]
    updates = filter_status_updates(events).select(
        "order_id", *order_cols, "shipping_status"
    )
    previous_status = last_before("shipping_status")
    with_previous = with_lookbacks(
        updates, ["order_id"], order_cols, from_status=previous_status
    )
    changes = materialize(with_previous.filter("NOT shipping_status <=> from_status"))
    return (
        with_lookbacks(
            changes, ["order_id"], order_cols, since=last_before("event_time")
        )
        .filter("from_status IS NOT NULL")
        .withColumn("hours", hours_between("since", "event_time"))
        .groupBy("from_status", col("shipping_status").alias("to_status"))
        .agg(
            count("*").alias("transitions"),
            count_distinct("order_id").alias("orders"),
            avg("hours").alias("mean_hours"),
            F.max("hours").alias("max_hours"),
        )
    )


def daily_backlog(events: DataFrame) -> DataFrame:
    """Count the orders in each status at the end of each day, using updates ingested by then.

    To avoid a row per order per day, each status change emits +1 for the new status and -1 for
    the old one, and only the running totals per status are forward-filled.
    """
    updates = filter_status_updates(events).withColumn("day", utc_date("ingest_time"))
    order_window = Window.partitionBy("order_id").orderBy("day")
    status_deltas = (
        updates.groupBy("order_id", "day")
        .agg(expr(f"max({STATUS_UPDATE_STRUCT}) AS latest"))
        .withColumn("entered", F.max("latest").over(order_window)["shipping_status"])
        .withColumn("exited", lag("entered").over(order_window))
        .selectExpr(
            "day", "stack(2, entered, 1, exited, -1) AS (shipping_status, change)"
        )
        .filter("shipping_status IS NOT NULL")
    )
    status_window = Window.partitionBy("shipping_status").orderBy("day")
    return (
        status_deltas.groupBy("shipping_status", "day")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "orders": F.sum("change").over(status_window),
                "next_change": lead("day").over(status_window),
                "last_day": updates.select(F.max("day")).scalar(),
            }
        )
        .filter("orders > 0")
        .selectExpr(
            "explode(sequence(day, coalesce(next_change - 1, last_day))) AS day",
            "shipping_status",
            "orders",
        )
    )
