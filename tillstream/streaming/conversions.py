"""Streaming join of add-to-cart events with the purchases that follow them.

A stream-stream join fixes its state partitioning on first start, so a session that later becomes a
hot key would stay in one task. Instead, events that can still match are kept in a state table, and
each micro-batch salts its own hot keys.
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import MICROS_PER_SECOND
from tillstream.functions.measures import IS_CART, IS_PURCHASE
from tillstream.operators.skew import HotKeys
from tillstream.sources.keyed_table import KeyedTable
from tillstream.streaming.runner import StreamRunConfig, append_batch, get_batch_label

CONVERSION_SCHEMA = """
    cart_arrival_id BIGINT, purchase_arrival_id BIGINT, session_id STRING, product_id STRING,
    wait_ms BIGINT"""

_SESSION_PRODUCT_KEYS = ["session_id", "product_id"]
_ACTION_KEYS = [*_SESSION_PRODUCT_KEYS, "arrival_id"]
_ACTION_SCHEMA = """
    arrival_id BIGINT, session_id STRING, product_id STRING, is_cart BOOLEAN, micros BIGINT"""


def start_conversions(
    events_df: DataFrame,
    folder: str,
    run_config: StreamRunConfig,
    within_seconds: int = 30 * 60,
    lateness_seconds: int = 60 * 60,
) -> StreamingQuery:
    """Append each cart-purchase match to a Parquet folder exactly once, in either arrival order.

    An event is dropped as late if it is more than `lateness_seconds` behind both the latest cart
    and the latest purchase of earlier batches. An event is evicted from state once every event it
    could match would be late.
    """
    spark = events_df.sparkSession
    state = KeyedTable(
        spark, f"{run_config.checkpoint}/waiting", _ACTION_SCHEMA, _ACTION_KEYS
    )
    matcher = _ConversionMatcher(
        state,
        folder,
        within_seconds * MICROS_PER_SECOND,
        lateness_seconds * MICROS_PER_SECOND,
    )
    actions_df = events_df.filter(f"{IS_CART} OR {IS_PURCHASE}").selectExpr(
        "arrival_id",
        *_SESSION_PRODUCT_KEYS,
        f"{IS_CART} AS is_cart",
        "unix_micros(event_time) micros",
    )
    return run_config.start(
        spark, actions_df.dropna().writeStream.foreachBatch(matcher.advance)
    )


@dataclass(frozen=True)
class _ConversionMatcher:
    waiting: KeyedTable
    folder: str
    within: int
    lateness: int

    def advance(self, actions_df: DataFrame, batch_id: int) -> None:
        label = get_batch_label(actions_df, batch_id)
        if self.waiting.has_applied(label):
            return
        # Maximum event time seen for carts and for purchases, keyed by `is_cart`.
        max_times = dict(json.loads(self.waiting.latest_note() or "[]"))
        new_df = actions_df.filter(self._in_time("micros", max_times)).persist()
        try:
            buffered_df = self.waiting.read(
                lambda df: df.join(new_df, _SESSION_PRODUCT_KEYS, "left_semi")
            )
            combined_df = new_df.withColumn("is_new", lit(True)).unionByName(
                buffered_df, True
            )
            append_batch(self._new_pairs(combined_df), batch_id, self.folder)
            for is_cart, batch_max in new_df.groupBy("is_cart").max("micros").collect():
                max_times[is_cart] = max(batch_max, max_times.get(is_cart, batch_max))
            can_match = self._in_time(
                f"micros + if(is_cart, {self.within}, 0)", max_times
            )
            self.waiting.upsert(
                new_df.filter(can_match),
                withdrawing=self.waiting.read().filter(f"NOT ({can_match})"),
                label=label,
                note=json.dumps(list(max_times.items())),
            )
        finally:
            new_df.unpersist()

    def _in_time(self, micros_expr: str, max_times: dict[bool, int]) -> str:
        return (
            f"{micros_expr} >= {min(max_times.values()) - self.lateness}"
            if len(max_times) == 2
            else "true"
        )

    def _new_pairs(self, actions_df: DataFrame) -> DataFrame:
        """Join carts to purchases in the conversion window, keeping pairs with an `is_new` event.

        The join key includes the cart's time bucket (`period`), which is one window long, so a
        purchase is compared only with carts in the same or the previous bucket.
        """
        join_keys = [*_SESSION_PRODUCT_KEYS, "period"]
        bucketed_df = actions_df.selectExpr(
            *_SESSION_PRODUCT_KEYS,
            f"(micros - pmod(micros, {self.within})) div {self.within} AS period",
            "struct(arrival_id, micros, is_new) AS action",
        )
        carts_df = bucketed_df.filter("is_cart").withColumnRenamed("action", "cart")
        purchases_df = bucketed_df.filter("NOT is_cart").withColumnRenamed(
            "action", "purchase"
        )
        purchases_df = purchases_df.withColumn(
            "period", expr("explode(array(period - 1, period))")
        )
        # Salt each side's hot keys, and replicate the other side's matching rows to every salt.
        cart_hot_keys = HotKeys.find(carts_df, join_keys)
        purchase_hot_keys = HotKeys.find(purchases_df, join_keys)
        carts_df = cart_hot_keys.deal_out(carts_df, "cart_salt")
        purchases_df = purchase_hot_keys.deal_out(purchases_df, "purchase_salt")
        carts_df = purchase_hot_keys.copy_to_all(carts_df, "purchase_salt")
        purchases_df = cart_hot_keys.copy_to_all(purchases_df, "cart_salt")
        return (
            carts_df.join(purchases_df, [*join_keys, "cart_salt", "purchase_salt"])
            .filter(f"purchase.micros - cart.micros BETWEEN 0 AND {self.within}")
            .filter("cart.is_new OR purchase.is_new")
            .selectExpr(
                "cart.arrival_id AS cart_arrival_id",
                "purchase.arrival_id AS purchase_arrival_id",
                *_SESSION_PRODUCT_KEYS,
                "(purchase.micros - cart.micros) div 1000 AS wait_ms",
            )
        )
