"""Sliding-window product interaction counts and threshold alerts, for batch and streaming."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json, window

from tillstream.functions.clock import SECONDS_PER_DAY, parse_utc_timestamp, add_seconds
from tillstream.functions.measures import IS_SHOPPING
from tillstream.operators.wire import decode_events, require_parsed

INTERACTION_FIELDS = ("event_id", "event_type", "event_time", "product_id")

TREND_SCHEMA = (
    "product_id STRING, count BIGINT, window_start TIMESTAMP, window_end TIMESTAMP"
)
ALERT_SCHEMA = f"row_key STRING, {TREND_SCHEMA}"

_SECONDS_BEFORE_EPOCH = 1970 * 366 * SECONDS_PER_DAY

_IS_INTERACTION = f"""
    {IS_SHOPPING} AND event_id IS NOT NULL AND event_time IS NOT NULL AND product_id IS NOT NULL"""


@dataclass(frozen=True)
class TrendSettings:
    """Window, watermark and alert settings. Windows are epoch-aligned and end-exclusive."""

    window_seconds: int = 20
    slide_seconds: int = 5
    # Watermark delay: a window closes once its end is this far behind the latest event time.
    delay_seconds: int = 5
    # Minimum number of interactions in a window that triggers an alert.
    threshold: int = 3
    # If set, streaming jobs drop interactions timestamped further ahead of processing time than
    # this. Otherwise one producer with clock skew can advance the watermark far into the future.
    max_lead_seconds: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.slide_seconds <= self.window_seconds:
            raise ValueError("the slide must be positive and no longer than the window")
        if self.delay_seconds < 0 or self.threshold < 1:
            raise ValueError(
                "the delay must not be negative and the threshold must be positive"
            )

    @property
    def windows_per_event(self) -> int:
        """Maximum number of overlapping windows that an event can fall into."""
        return math.ceil(self.window_seconds / self.slide_seconds)

    def windows(self) -> Column:
        """Return the `window` column, which assigns rows to sliding windows by `event_time`."""
        duration = f"{self.window_seconds} seconds"
        slide = f"{self.slide_seconds} seconds"
        return window("event_time", duration, slide)


DEFAULT_TRENDS = TrendSettings()


def filter_interactions(events: DataFrame) -> DataFrame:
    """Keep clicks, cart adds and purchases with an ID, time and product. Does not deduplicate."""
    return events.filter(_IS_INTERACTION)


def decode_interactions(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Decode `line` into interaction fields, dropping lines that are not interactions.

    Interactions with an unparseable timestamp are also dropped, or fail the job if `strict`.
    """
    event_time = parse_utc_timestamp("event_time")
    if strict:
        event_time = require_parsed(event_time, "event_time", _IS_INTERACTION)
    candidates = filter_interactions(decode_events(lines, INTERACTION_FIELDS))
    return candidates.withColumn("event_time", event_time).filter(
        "event_time IS NOT NULL"
    )


def trend_counts(
    interactions: DataFrame, settings: TrendSettings = DEFAULT_TRENDS
) -> DataFrame:
    """Count interactions per product and non-empty window.

    For streams, the watermark is applied here, after filtering, so only interactions advance it.
    """
    offset_seconds = 0
    if interactions.isStreaming:
        # Spark's initial watermark is the epoch, so shift event times forward by whole slides to
        # avoid dropping pre-epoch events as late. The shift is reversed after aggregation.
        num_slides = (
            _SECONDS_BEFORE_EPOCH + settings.delay_seconds
        ) // settings.slide_seconds + 1
        offset_seconds = num_slides * settings.slide_seconds
        interactions = _with_watermark(interactions, settings, offset_seconds)
    window_counts = interactions.groupBy("product_id", settings.windows()).count()
    return window_counts.select(
        "product_id",
        "count",
        add_seconds("window.start", -offset_seconds).alias("window_start"),
        add_seconds("window.end", -offset_seconds).alias("window_end"),
    )


def _with_watermark(
    interactions: DataFrame, settings: TrendSettings, offset_seconds: int
) -> DataFrame:
    if settings.max_lead_seconds is not None:
        max_event_time = (
            f"current_timestamp() + INTERVAL {settings.max_lead_seconds} SECONDS"
        )
        interactions = interactions.filter(f"event_time <= {max_event_time}")
    shifted = interactions.withColumn(
        "event_time", add_seconds("event_time", offset_seconds)
    )
    return shifted.withWatermark("event_time", f"{settings.delay_seconds} seconds")


def trend_alerts(
    trends: DataFrame, settings: TrendSettings = DEFAULT_TRENDS
) -> DataFrame:
    """Return trends that meet the threshold, keyed by product and window end in epoch millis."""
    alerts = trends.filter(col("count") >= settings.threshold)
    return alerts.selectExpr(
        "product_id || '-' || unix_millis(window_end) AS row_key", "*"
    )


def with_log_line(trends: DataFrame) -> DataFrame:
    """Add a `line` column with the trend serialized as compact JSON."""
    trend = struct("product_id", "count", "window_start", "window_end")
    json_options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'"}
    return trends.withColumn("line", to_json(trend, json_options))
