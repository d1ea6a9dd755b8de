"""Plans that run the table-maintenance streaming jobs on stored data and return their output."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.orders import filter_status_updates
from tillstream.plans._stores import create_temp_run
from tillstream.scratch import create_scratch_folder
from tillstream.sources.files import read_folder
from tillstream.sources.tables import SCHEMAS, read_table, stream_table
from tillstream.streaming.conversions import CONVERSION_SCHEMA, start_conversions
from tillstream.streaming.deadlines import DeliveryDeadlineTracker
from tillstream.streaming.deduplication import start_deduplication
from tillstream.streaming.replay import replay, split_evenly
from tillstream.streaming.runner import await_all
from tillstream.streaming.tables import (
    IncrementalDailyMetrics,
    get_shipment_status_table,
    start_shipment_status,
)
from tillstream.streaming.visits import VisitTracker


def stream_daily_metrics(
    spark: SparkSession, tables: str, batches: int = 3
) -> DataFrame:
    """Compute the daily product metrics incrementally from micro-batches of raw lines.

    Each batch upserts the affected rows, so dashboards do not have to wait for the nightly job.
    The final metrics for each day match that job's output.
    """
    batch_dfs = split_evenly(read_table(spark, tables, "event_log"), batches, "line_id")
    metrics = IncrementalDailyMetrics(spark, create_scratch_folder(spark, "metrics"))
    run = create_temp_run(spark)
    replay(batch_dfs, lambda lines: metrics.start(lines, run))
    return metrics.read()


def stream_shipment_status(
    spark: SparkSession, tables: str, batches: int = 3
) -> DataFrame:
    """Track each order's current shipping status from late and out-of-order updates.

    Returns one row per order with the latest status by event time, even if it follows 'delivered'.
    Each row also includes the number of `updates` and an `ever_delayed` flag.
    """
    updates_df = filter_status_updates(read_table(spark, tables, "shop_events"))
    table = get_shipment_status_table(spark, create_scratch_folder(spark, "status"))
    run = create_temp_run(spark)
    replay(
        split_evenly(updates_df, batches),
        lambda events: start_shipment_status(events, table, run),
    )
    return table.read()


def stream_deduplicate(spark: SparkSession, tables: str, batches: int = 3) -> DataFrame:
    """Deduplicate the stream by event id so that downstream jobs count each event once.

    Keeps the first arrival of each id, regardless of when duplicates arrive or what they contain.
    Events without an id cannot be deduplicated and are all kept.
    """
    events_df = read_table(spark, tables, "shop_events")
    output_dir = create_scratch_folder(spark, "events")
    run = create_temp_run(spark)
    replay(
        split_evenly(events_df, batches),
        lambda events: start_deduplication(events, output_dir, run),
    )
    deduplicated_df = read_folder(spark, output_dir, SCHEMAS["shop_events"])
    return deduplicated_df.select(
        "arrival_id", "event_id", "event_type", "event_time", "product_id"
    )


def stream_cart_to_purchase(spark: SparkSession, tables: str) -> DataFrame:
    """Join cart events to purchases of the same product and session in the next 30 minutes.

    Returns one row per matching pair, with the time between the two events. A row is emitted once
    both events have arrived, in either order.
    """
    events = stream_table(spark, tables, "shop_events")
    output_dir = create_scratch_folder(spark, "matches")
    await_all(start_conversions(events, output_dir, create_temp_run(spark)))
    return read_folder(spark, output_dir, CONVERSION_SCHEMA)


def stream_user_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize each user's events into visits with a 30-minute inactivity gap.

    Session ids are ignored. Returns one row per visit, with its start and end time, event count,
    purchase count and revenue. Open visits are included, and late events are never dropped.
    """
    tracker = VisitTracker(spark, create_scratch_folder(spark, "visits"))
    await_all(
        tracker.start(
            stream_table(spark, tables, "shop_events"), create_temp_run(spark)
        )
    )
    return tracker.read()


def stream_stalled_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Return alerts for orders that were not delivered within four days of purchase.

    An alert fires once event time passes the `deadline`, even if the order has no further events.
    It records the status as of the deadline and is not retracted by a later delivery.
    """
    tracker = DeliveryDeadlineTracker(spark, create_scratch_folder(spark, "deadlines"))
    await_all(
        tracker.start(
            stream_table(spark, tables, "shop_events"), create_temp_run(spark)
        )
    )
    return tracker.stalled_orders()
