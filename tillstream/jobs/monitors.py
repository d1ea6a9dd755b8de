"""Registry of streaming jobs over typed events, each with one folder for output and checkpoint."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.trends import filter_interactions
from tillstream.sources.files import read_folder
from tillstream.sources.tables import SCHEMAS, read_table, stream_table
from tillstream.streaming import trends
from tillstream.streaming.conversions import CONVERSION_SCHEMA, start_conversions
from tillstream.streaming.deadlines import DeliveryDeadlineTracker
from tillstream.streaming.deduplication import start_deduplication
from tillstream.streaming.runner import StreamRunConfig
from tillstream.streaming.tables import get_shipment_status_table, start_shipment_status
from tillstream.streaming.visits import VisitTracker


@dataclass(frozen=True)
class MonitorContext:
    """Context for a monitor that streams `shop_events` from `tables` and writes under `folder`."""

    spark: SparkSession
    tables: str
    folder: str
    period_seconds: float | None

    @property
    def events(self) -> DataFrame:
        """A streaming DataFrame of existing and newly appended events."""
        return stream_table(self.spark, self.tables, "shop_events")

    @property
    def output(self) -> str:
        """The output folder path."""
        return f"{self.folder}/output"

    @property
    def run(self) -> StreamRunConfig:
        """The run configuration for resuming from this monitor's checkpoint."""
        return StreamRunConfig(f"{self.folder}/checkpoint", self.period_seconds)

    def stored(self, table_name: str) -> DataFrame:
        """Read the current contents of a table as a static DataFrame."""
        return read_table(self.spark, self.tables, table_name)


@dataclass(frozen=True)
class Monitor:
    """Callbacks to start or resume a streaming job and to read its output."""

    start: Callable[[MonitorContext], StreamingQuery]
    read: Callable[[MonitorContext], DataFrame]


MONITORS = {
    "unique-events": Monitor(
        start=lambda ctx: start_deduplication(ctx.events, ctx.output, ctx.run),
        read=lambda ctx: read_folder(ctx.spark, ctx.output, SCHEMAS["shop_events"]),
    ),
    "leaderboard": Monitor(
        start=lambda ctx: trends.start_leaderboard(
            filter_interactions(ctx.events), ctx.output, ctx.run
        ),
        read=lambda ctx: read_folder(ctx.spark, ctx.output, trends.LEADERBOARD_SCHEMA),
    ),
    "category-trends": Monitor(
        start=lambda ctx: trends.start_category_trends(
            filter_interactions(ctx.events),
            ctx.stored("price_list"),
            ctx.output,
            ctx.run,
        ),
        read=lambda ctx: read_folder(
            ctx.spark, ctx.output, trends.CATEGORY_TREND_SCHEMA
        ),
    ),
    "conversions": Monitor(
        start=lambda ctx: start_conversions(ctx.events, ctx.output, ctx.run),
        read=lambda ctx: read_folder(ctx.spark, ctx.output, CONVERSION_SCHEMA),
    ),
    "visits": Monitor(
        start=lambda ctx: VisitTracker(ctx.spark, ctx.output).start(
            ctx.events, ctx.run
        ),
        read=lambda ctx: VisitTracker(ctx.spark, ctx.output).read(),
    ),
    "shipments": Monitor(
        start=lambda ctx: start_shipment_status(
            ctx.events, get_shipment_status_table(ctx.spark, ctx.output), ctx.run
        ),
        read=lambda ctx: get_shipment_status_table(ctx.spark, ctx.output).read(),
    ),
    "stalled-orders": Monitor(
        start=lambda ctx: DeliveryDeadlineTracker(ctx.spark, ctx.output).start(
            ctx.events, ctx.run
        ),
        read=lambda ctx: DeliveryDeadlineTracker(
            ctx.spark, ctx.output
        ).stalled_orders(),
    ),
}
