"""Streaming trend queries. Each consumes interactions and processes windows as they close.

Windows with the same bounds close in the same micro-batch for all products. Cross-product rankings
and aggregations therefore run as batch operations on closed windows, and the only streaming state
is one count per open window.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.measures import category_or_unknown
from tillstream.operators.alert_cells import to_cells
from tillstream.operators.trends import (
    ALERT_SCHEMA,
    DEFAULT_TRENDS,
    TREND_SCHEMA,
    TrendSettings,
    trend_alerts,
    trend_counts,
    with_log_line,
)
from tillstream.session import overriding
from tillstream.sources.cell_store import RETRY_DELAYS, CellWriter, send_cells
from tillstream.sources.keyed_table import KeyedTable
from tillstream.streaming.runner import StreamRunConfig, append_batch

ALERT_TABLE_NAME = "trend_alerts"
TREND_LOG_SCHEMA = f"{TREND_SCHEMA}, line STRING"
LEADERBOARD_SCHEMA = (
    "window_end TIMESTAMP, position INT, product_id STRING, count BIGINT"
)
CATEGORY_TREND_SCHEMA = """
    category STRING, count BIGINT, products BIGINT, window_start TIMESTAMP, window_end TIMESTAMP"""

# In a partitioned write, a task falls back to sorting only once it has this many files open.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def get_alert_table(spark: SparkSession, warehouse_path: str) -> KeyedTable:
    """Return the `trend_alerts` table under `warehouse_path`. The first upsert creates it."""
    return KeyedTable(
        spark, f"{warehouse_path}/{ALERT_TABLE_NAME}", ALERT_SCHEMA, ["row_key"]
    )


def start_trend_alerts(
    interactions_df: DataFrame,
    alert_table: KeyedTable,
    log_path: str,
    run_config: StreamRunConfig,
    settings: TrendSettings = DEFAULT_TRENDS,
    on_alerts: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Log every closed window, and upsert those that reach the threshold into `alert_table`.

    The log stores plain columns, which is far cheaper than JSON; `with_log_line` serializes them.
    `on_alerts` is called with each batch's alerts after the upsert, and again on replay.
    """

    def log_and_alert(closed_windows_df: DataFrame, batch_id: int) -> None:
        # Read the log back to avoid a second pass over the state store. Partitioning by
        # `alerting` limits that read to the windows that raise an alert.
        observation = Observation()
        flagged_df = closed_windows_df.withColumn(
            "alerting", col("count") >= settings.threshold
        )
        observed_df = flagged_df.observe(
            observation, count_if("alerting").alias("alerts")
        )
        with overriding(closed_windows_df.sparkSession, _CONCURRENT_WRITERS_CONF):
            logged_df = append_batch(
                observed_df, batch_id, log_path, split_by=["alerting"]
            )
        if observation.get["alerts"]:
            alerts_df = trend_alerts(
                logged_df.filter("alerting").drop("alerting"), settings
            )
            upserted_df = alert_table.upsert(alerts_df)
            if on_alerts:
                on_alerts(upserted_df)

    return _start_closed_window_query(
        interactions_df, log_and_alert, run_config, settings
    )


def start_trend_counts(
    interactions_df: DataFrame,
    output_path: str,
    run_config: StreamRunConfig,
    settings: TrendSettings = DEFAULT_TRENDS,
) -> StreamingQuery:
    """Append each closed window to `output_path` exactly once."""

    def write_counts(closed_windows_df: DataFrame, batch_id: int) -> None:
        append_batch(closed_windows_df, batch_id, output_path)

    return _start_closed_window_query(
        interactions_df, write_counts, run_config, settings
    )


def start_trend_log(
    interactions_df: DataFrame,
    log_path: str,
    run_config: StreamRunConfig,
    settings: TrendSettings = DEFAULT_TRENDS,
) -> StreamingQuery:
    """Append each closed window to a log exactly once, as columns and as a JSON `line`."""

    def write_log(closed_windows_df: DataFrame, batch_id: int) -> None:
        append_batch(with_log_line(closed_windows_df), batch_id, log_path)

    return _start_closed_window_query(interactions_df, write_log, run_config, settings)


def start_alert_export(
    interactions_df: DataFrame,
    writer: CellWriter,
    put_log_path: str,
    run_config: StreamRunConfig,
    settings: TrendSettings = DEFAULT_TRENDS,
    retry_waits: Sequence[float] = RETRY_DELAYS,
) -> StreamingQuery:
    """Write each alert to a key-value store as four cells, and log the writes to `put_log_path`.

    The query fails if a cell write exhausts its retries. A restart resends the entire batch.
    """

    def export_alerts(closed_windows_df: DataFrame, _: int) -> None:
        send_cells(
            to_cells(trend_alerts(closed_windows_df, settings)),
            writer,
            put_log_path,
            retry_waits,
        )

    return _start_closed_window_query(
        interactions_df, export_alerts, run_config, settings
    )


def start_leaderboard(
    interactions_df: DataFrame,
    output_path: str,
    run_config: StreamRunConfig,
    settings: TrendSettings = DEFAULT_TRENDS,
    limit: int = 3,
) -> StreamingQuery:
    """Append the top `limit` alerting products by count in each closed window to `output_path`."""

    def write_top_products(closed_windows_df: DataFrame, batch_id: int) -> None:
        rank_window = Window.partitionBy("window_end").orderBy(
            desc("count"), "product_id"
        )
        ranked_df = trend_alerts(closed_windows_df, settings).select(
            "window_end",
            row_number().over(rank_window).alias("position"),
            "product_id",
            "count",
        )
        append_batch(ranked_df.filter(col("position") <= limit), batch_id, output_path)

    return _start_closed_window_query(
        interactions_df, write_top_products, run_config, settings
    )


def start_category_trends(
    interactions_df: DataFrame,
    price_list_df: DataFrame,
    output_path: str,
    run_config: StreamRunConfig,
    settings: TrendSettings = DEFAULT_TRENDS,
) -> StreamingQuery:
    """Aggregate closed windows by price-list category and append those that reach the threshold."""
    category_lookup_df = price_list_df.select("product_id", "category")

    def write_category_counts(closed_windows_df: DataFrame, batch_id: int) -> None:
        category_counts_df = (
            closed_windows_df.join(category_lookup_df, "product_id", "left")
            .groupBy(
                category_or_unknown().alias("category"), "window_start", "window_end"
            )
            .agg(F.sum("count").alias("count"), count("*").alias("products"))
        )
        append_batch(
            category_counts_df.filter(col("count") >= settings.threshold),
            batch_id,
            output_path,
        )

    return _start_closed_window_query(
        interactions_df, write_category_counts, run_config, settings
    )


def _start_closed_window_query(
    interactions_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    run_config: StreamRunConfig,
    settings: TrendSettings,
) -> StreamingQuery:
    counts_df = trend_counts(interactions_df, settings)
    writer = counts_df.writeStream.outputMode("append").foreachBatch(batch_handler)
    return run_config.start(
        interactions_df.sparkSession, writer, watermark_releases_rows=True
    )
