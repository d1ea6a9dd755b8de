"""Orchestrate the ingest, trend alert and daily metrics jobs under a single root folder."""

from collections.abc import Iterable, Iterator, Sequence
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import utc_day
from tillstream.functions.measures import to_money, round_to_cents, total
from tillstream.jobs.daily_metrics import publish_archive_days, refresh_stale_days
from tillstream.operators.alert_cells import to_cells
from tillstream.operators.trends import (
    DEFAULT_TRENDS,
    TREND_SCHEMA,
    TrendSettings,
    decode_interactions,
    with_log_line,
)
from tillstream.sources.archive import RawArchive
from tillstream.sources.cell_store import CellWriter, ParquetCellStore, send_cells
from tillstream.sources.files import read_folder
from tillstream.sources.handoff import (
    deliver_finished_files,
    read_rolled_folders,
    stream_ready,
)
from tillstream.sources.tables import table_path
from tillstream.sources.warehouse import DEFAULT_DATABASE, MetricsTable
from tillstream.streaming.ingest import (
    ARCHIVE_ROLL_SECONDS,
    HANDOFF_ROLL_SECONDS,
    FanoutQueries,
    start_fanout,
    stream_lines,
)
from tillstream.streaming.runner import (
    TRIGGER_AVAILABLE_NOW,
    StreamRunConfig,
    await_all,
)
from tillstream.streaming.trends import (
    ALERT_TABLE_NAME,
    get_alert_table,
    start_alert_export,
    start_trend_alerts,
)

POLL_SECONDS = 2
_READY_POLL_SECONDS = 0.2


class ShopSystem:
    """The three jobs and their storage. Jobs share only files, so each can resume independently."""

    def __init__(
        self, spark: SparkSession, root: str, database: str = DEFAULT_DATABASE
    ) -> None:
        self.spark = spark
        self.archive = RawArchive(spark, f"{root}/archive")
        self.metrics = MetricsTable(spark, f"{root}/warehouse", database)
        self.alerts = get_alert_table(spark, f"{root}/warehouse")
        self.cells = ParquetCellStore(spark, f"{root}/cells")
        self.handoff_folder = f"{root}/handoff"
        self.ready_folder = f"{root}/ready"
        self.trend_log_folder = f"{root}/trend_log"
        self.put_log = table_path(root, "alert_puts")
        self.ingest_checkpoint = f"{root}/checkpoints/ingest"
        self.trend_checkpoint = f"{root}/checkpoints/trends"
        self.export_checkpoint = f"{root}/checkpoints/export"

    def start_ingest(
        self,
        lines: DataFrame,
        archive_roll_seconds: float | None = ARCHIVE_ROLL_SECONDS,
        handoff_roll_seconds: float | None = HANDOFF_ROLL_SECONDS,
    ) -> FanoutQueries:
        """Fan out a stream of (`ingest_time`, `line`) rows to the archive and hand-off folder."""
        return start_fanout(
            lines,
            self.archive,
            self.handoff_folder,
            self.ingest_checkpoint,
            archive_roll_seconds,
            handoff_roll_seconds,
        )

    def start_trends(
        self,
        settings: TrendSettings = DEFAULT_TRENDS,
        poll_seconds: float | None = POLL_SECONDS,
        writer: CellWriter | None = None,
    ) -> StreamingQuery:
        """Stream from the hand-off folder, logging closed windows and updating the alert table.

        If `writer` is given, each alert is also written to a key-value store as its window closes.
        """
        return start_trend_alerts(
            decode_interactions(stream_lines(self.spark, self.handoff_folder)),
            self.alerts,
            self.trend_log_folder,
            StreamRunConfig(self.trend_checkpoint, poll_seconds),
            settings,
            writer
            and (lambda alerts: send_cells(to_cells(alerts), writer, self.put_log)),
        )

    def trend_log(self) -> DataFrame:
        """Return all windows closed by the trend job, both as columns and as a JSON `line`."""
        return with_log_line(
            read_folder(self.spark, self.trend_log_folder, TREND_SCHEMA)
        )

    def catch_up(
        self,
        lines: DataFrame,
        days: Sequence[str] | None = None,
        settings: TrendSettings = DEFAULT_TRENDS,
    ) -> None:
        """Ingest available data, emit alerts, and publish metrics for `days` or all stale days."""
        await_all(
            *self.start_ingest(lines, TRIGGER_AVAILABLE_NOW, TRIGGER_AVAILABLE_NOW)
        )
        trend_query = self.start_trends(settings, TRIGGER_AVAILABLE_NOW)
        try:
            if days:
                publish_archive_days(self.archive, self.metrics, days)
            else:
                refresh_stale_days(self.archive, self.metrics)
        finally:
            await_all(trend_query)

    def export_alerts(
        self,
        listings: Iterable[DataFrame],
        writer: CellWriter,
        settings: TrendSettings = DEFAULT_TRENDS,
    ) -> None:
        """Export alerts from external collectors' files as cells, using one long-running query.

        `listings` are successive snapshots of the collectors' folders. The newly completed files in
        each form one micro-batch. Cells for the windows it closes are written before the next
        listing is read.
        """
        interactions = decode_interactions(stream_ready(self.spark, self.ready_folder))
        run_config = StreamRunConfig(self.export_checkpoint, _READY_POLL_SECONDS)
        query = None
        try:
            for listing in listings:
                deliver_finished_files(listing, self.ready_folder)
                query = query or start_alert_export(
                    interactions, writer, self.put_log, run_config, settings
                )
                query.processAllAvailable()
        finally:
            if query:
                query.stop()

    def export_from_folders(
        self,
        source_root: str,
        writer: CellWriter,
        poll_seconds: float | None = POLL_SECONDS,
        settings: TrendSettings = DEFAULT_TRENDS,
        stop: Event | None = None,
    ) -> None:
        """Run `export_alerts` on folders under `source_root` until interrupted or `stop` is set."""
        stop = stop or Event()

        def poll_listings() -> Iterator[DataFrame]:
            yield read_rolled_folders(self.spark, source_root)
            while poll_seconds is not TRIGGER_AVAILABLE_NOW and not stop.wait(
                poll_seconds
            ):
                yield read_rolled_folders(self.spark, source_root)

        self.export_alerts(poll_listings(), writer, settings)

    def sql(self, statement: str) -> DataFrame:
        """Register the metrics table, `trend_alerts` and `trend_log`, then run a SQL statement."""
        self.metrics.register()
        self.alerts.read().createOrReplaceTempView(ALERT_TABLE_NAME)
        self.trend_log().createOrReplaceTempView("trend_log")
        return self.spark.sql(statement)

    def alerts_beside_sales(self) -> DataFrame:
        """Return sales, alert count and peak count for each day and product in either table."""
        sales = self.metrics.read().withColumnRenamed("reference_date", "day")
        alerts = self.alerts.read().withColumn("day", utc_day("window_start"))
        return (
            sales.unionByName(alerts, allowMissingColumns=True)
            .groupBy("day", "product_id")
            .agg(
                expr("coalesce(sum(clicks), 0) AS clicks"),
                expr("coalesce(sum(purchases), 0) AS purchases"),
                round_to_cents(total(to_money(col("revenue")))).alias("revenue"),
                count("count").alias("alerts"),
                expr("coalesce(max(count), 0) AS peak_count"),
            )
        )
