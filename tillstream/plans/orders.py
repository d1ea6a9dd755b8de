"""Reports on orders and their shipments."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.clock import utc_start_of_day
from tillstream.jobs.ledger import OrderLedger
from tillstream.operators import orders
from tillstream.scratch import create_scratch_folder
from tillstream.sources.tables import read_table
from tillstream.streaming.replay import split_at_timestamps


def order_ledger_merge(
    spark: SparkSession, tables: str, second_load_from: str = "2025-03-17"
) -> DataFrame:
    """Merge the event history into the order ledger in two incremental loads.

    Returns one row per order, with its purchase count, value and latest status. The second load
    reads only its own events and the ledger, and the result matches a single full load.
    """
    ledger = OrderLedger(spark, create_scratch_folder(spark, "ledger"))
    first_load_df, second_load_df = split_at_timestamps(
        read_table(spark, tables, "shop_events"), utc_start_of_day(second_load_from)
    )
    ledger.merge(first_load_df, f"before-{second_load_from}")
    ledger.merge(second_load_df, f"from-{second_load_from}")
    return ledger.read()


def delivery_times(spark: SparkSession, tables: str) -> DataFrame:
    """Compute delayed and delivered order counts and delivery times per order date.

    The order time is that of its first purchase; earlier status updates are ignored. The median and
    90th percentile are exact and cover delivered orders only.
    """
    return orders.delivery_times(read_table(spark, tables, "shop_events"))


def delivery_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the cumulative share of orders delivered by each hour, per category (Kaplan-Meier).

    Open orders are right-censored. Returns one row per category and whole `hour` since ordering
    with at least one delivery. Use it to set a delivery SLA that a given share of orders will meet.
    """
    return orders.delivery_curves(read_table(spark, tables, "shop_events"))


def shipment_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize shipping status transitions to show where orders stall or regress.

    Returns one row per pair of consecutive statuses by event time, with the transition count,
    distinct order count, and mean and maximum time spent in the first status.
    """
    return orders.status_transitions(read_table(spark, tables, "shop_events"))


def daily_order_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Count orders by shipping status in a point-in-time snapshot at the end of each day.

    An order's status is carried forward until a newer update is ingested. Late updates therefore
    never change earlier days, and each snapshot matches what the warehouse knew at the time.
    """
    return orders.daily_backlog(read_table(spark, tables, "shop_events"))
