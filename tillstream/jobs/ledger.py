"""Order ledger with one row per order, updated by incremental loads."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.measures import round_to_cents
from tillstream.operators.orders import (
    LEDGER_SCHEMA,
    to_ledger_entries,
    aggregate_ledger,
)
from tillstream.sources.keyed_table import KeyedTable


class OrderLedger:
    """Table of each order's purchases, value and latest shipping status."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._orders = KeyedTable(spark, path, LEDGER_SCHEMA, ["order_id"])

    def merge(self, events: DataFrame, load_name: str) -> None:
        """Upsert the orders affected by new events. No-op if `load_name` was already applied."""
        if self._orders.has_applied(load_name):
            return
        new_entries = to_ledger_entries(events)
        existing_orders = self._orders.lookup(new_entries.select("order_id").distinct())
        self._orders.upsert(
            aggregate_ledger(new_entries.unionByName(existing_orders)), label=load_name
        )

    def read(self) -> DataFrame:
        """Return the ledger. Order values are stored unrounded and rounded to cents on read."""
        return (
            self._orders.read()
            .withColumn("order_value", round_to_cents("order_value"))
            .selectExpr(
                "* EXCEPT (last_update)",
                "last_update.shipping_status",
                "last_update.event_time AS status_time",
            )
        )
