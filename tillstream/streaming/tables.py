"""Daily metrics and shipment status tables, updated incrementally from a stream.

Each micro-batch upserts the affected keys, and replays are idempotent. Late events are never
dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import utc_date
from tillstream.functions.measures import MONEY_TYPE
from tillstream.operators.metrics import (
    METRIC_FIELDS,
    daily_totals,
    metrics_from_totals,
    sum_totals_exprs,
)
from tillstream.operators.orders import shipment_status
from tillstream.operators.wire import decode_events
from tillstream.sources.keyed_table import KeyedTable
from tillstream.streaming.runner import StreamRunConfig, get_batch_label

_METRIC_KEYS = ["reference_date", "product_id", "category"]
_TOTALS_SCHEMA = f"""
    reference_date DATE, product_id STRING, category STRING, events BIGINT, clicks BIGINT,
    add_to_cart BIGINT, purchases BIGINT, units_sold BIGINT, revenue {MONEY_TYPE}"""


class IncrementalDailyMetrics:
    """Daily product metrics, stored as unrounded running totals and updated by each micro-batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._totals = KeyedTable(spark, path, _TOTALS_SCHEMA, _METRIC_KEYS)

    def start(self, lines_df: DataFrame, run_config: StreamRunConfig) -> StreamingQuery:
        """Start or resume consuming a stream of (`ingest_time`, `line`) rows."""
        return run_config.start(
            lines_df.sparkSession, lines_df.writeStream.foreachBatch(self._add)
        )

    def read(self) -> DataFrame:
        """Return the current metrics with the columns of the published table."""
        return metrics_from_totals(self._totals.read())

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_label = get_batch_label(batch_df, batch_id)
        if self._totals.has_applied(batch_label):
            return
        events_df = decode_events(batch_df, METRIC_FIELDS).filter(
            "product_id IS NOT NULL"
        )
        batch_totals_df = daily_totals(events_df, utc_date("ingest_time")).persist()
        try:
            combined_df = batch_totals_df.unionByName(
                self._totals.lookup(batch_totals_df)
            )
            self._totals.upsert(
                combined_df.groupBy(_METRIC_KEYS).agg(*sum_totals_exprs()),
                label=batch_label,
            )
        finally:
            batch_totals_df.unpersist()


def get_shipment_status_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for `start_shipment_status`."""
    schema = """order_id STRING, shipping_status STRING, status_time TIMESTAMP, updates BIGINT,
                ever_delayed BOOLEAN"""
    return KeyedTable(spark, path, schema, ["order_id"])


def start_shipment_status(
    events_df: DataFrame, table: KeyedTable, run_config: StreamRunConfig
) -> StreamingQuery:
    """Upsert the latest shipping status for each order, handling out-of-order updates."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df)

    writer = (
        shipment_status(events_df)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return run_config.start(events_df.sparkSession, writer)
