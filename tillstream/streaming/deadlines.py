"""Alerts for orders that miss their delivery deadline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import MICROS_PER_SECOND, SECONDS_PER_HOUR, add_seconds
from tillstream.functions.measures import IS_PURCHASE
from tillstream.operators.orders import STATUS_UPDATE_STRUCT, filter_order_events
from tillstream.operators.skew import HotKeys
from tillstream.sources.keyed_table import KeyedTable
from tillstream.streaming.runner import StreamRunConfig

_FACT_SCHEMA = """
    order_id STRING, arrival_id BIGINT, event_time TIMESTAMP, is_purchase BOOLEAN,
    shipping_status STRING"""
_SETTLED_SCHEMA = """
    order_id STRING, ordered_at TIMESTAMP, deadline TIMESTAMP, last_status STRING,
    stalled BOOLEAN"""


class DeliveryDeadlineTracker:
    """Assigns each order a deadline and finalizes its outcome once the watermark passes it.

    Until then, its purchases and status updates are buffered in a `pending` table, because a
    late-arriving purchase can change which of them met the deadline. The maximum event time seen
    so far is stored in the same commit.

    Spark's event-time timers would route all events of an order through one Python task. Using a
    state table lets a hot order be spread across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deadline_hours: int = 96,
        delay_seconds: int = 5,
    ) -> None:
        fact_keys = ["order_id", "arrival_id", "event_time"]
        self._pending = KeyedTable(spark, f"{folder}/pending", _FACT_SCHEMA, fact_keys)
        self._settled = KeyedTable(
            spark, f"{folder}/settled", _SETTLED_SCHEMA, ["order_id"]
        )
        self._allowed_seconds = deadline_hours * SECONDS_PER_HOUR
        self._delay_seconds = delay_seconds

    def start(
        self, events_df: DataFrame, run_config: StreamRunConfig
    ) -> StreamingQuery:
        """Start or resume tracking deadlines for a stream of events."""
        writer = _extract_order_facts(events_df).writeStream.foreachBatch(self._advance)
        return run_config.start(events_df.sparkSession, writer)

    def stalled_orders(self) -> DataFrame:
        """Return orders not delivered by their deadline, with their status as of the deadline."""
        return self._settled.read().filter("stalled").drop("stalled")

    def _advance(self, facts_df: DataFrame, _: int) -> None:
        """Process a batch idempotently: facts are upserted and settled orders never change."""
        batch_max_micros = facts_df.select(unix_micros(F.max("event_time"))).first()[0]
        if batch_max_micros is None:
            return
        max_micros = max(
            batch_max_micros, int(self._pending.latest_note() or batch_max_micros)
        )
        cutoff = (
            max_micros
            - (self._delay_seconds + self._allowed_seconds) * MICROS_PER_SECOND
        )
        before_cutoff = f"event_time < timestamp_micros({cutoff})"
        due_df = (
            self._pending.read(lambda df: df.filter(before_cutoff))
            .unionByName(facts_df.filter(before_cutoff))
            .filter("is_purchase")
            .groupBy("order_id")
            .agg(F.min("event_time").alias("ordered_at"))
            .withColumn("deadline", add_seconds("ordered_at", self._allowed_seconds))
            .persist()
        )
        try:
            order_ids_df = (
                facts_df.select("order_id").union(due_df.select("order_id")).distinct()
            )
            settled_df = self._settled.lookup(order_ids_df).select("order_id")
            buffered_df = self._pending.read(
                lambda df: df.join(due_df, "order_id", "left_semi")
            )
            combined_df = buffered_df.unionByName(facts_df)
            hot_keys = HotKeys.find(combined_df, ["order_id"])
            unsettled_df = due_df.join(settled_df, "order_id", "left_anti")
            self._settled.upsert(
                _compute_order_outcomes(hot_keys.join(combined_df, unsettled_df))
            )
            open_facts_df = hot_keys.join(
                facts_df, settled_df.union(due_df.select("order_id")), "left_anti"
            )
            self._pending.upsert(
                open_facts_df, withdrawing=buffered_df, note=str(max_micros)
            )
        finally:
            due_df.unpersist()


def _compute_order_outcomes(facts_df: DataFrame) -> DataFrame:
    """Aggregate facts, which must include `ordered_at` and `deadline`, into one row per order."""
    last_update = (
        f"max({STATUS_UPDATE_STRUCT}) FILTER (WHERE shipping_status IS NOT NULL)"
    )
    return (
        facts_df.filter("event_time <= deadline")
        .groupBy("order_id", "ordered_at", "deadline")
        .agg(
            expr(f"({last_update}).shipping_status AS last_status"),
            expr("count_if(shipping_status = 'delivered') = 0 AS stalled"),
        )
    )


def _extract_order_facts(events_df: DataFrame) -> DataFrame:
    return (
        filter_order_events(events_df)
        .filter("event_time IS NOT NULL")
        .selectExpr(
            "order_id",
            "arrival_id",
            "event_time",
            f"{IS_PURCHASE} AS is_purchase",
            f"if({IS_PURCHASE}, NULL, shipping_status) AS shipping_status",
        )
    )
