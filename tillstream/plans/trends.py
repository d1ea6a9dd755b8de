"""Batch queries that recompute trends and alerts from the stored event history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tillstream.functions.clock import millis_between
from tillstream.jobs.quarantine import quarantine_future_events
from tillstream.operators import alert_review, lateness, products, trends
from tillstream.scratch import create_scratch_folder
from tillstream.sources.tables import read_table


def trend_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count interactions per product in each non-empty sliding window.

    Windows are 20 seconds long with a 5-second slide, so each interaction falls into four. Unlike
    the streaming job, this drops no late events and includes the final windows.
    """
    return trends.trend_counts(_read_interactions(spark, tables))


def trend_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return all historical alerts with their row keys, without dropping late events.

    An alert is a window with at least three interactions. Its row key is the product ID, a hyphen
    and the window end in epoch milliseconds.
    """
    return trends.trend_alerts(trend_counts(spark, tables))


def trend_late_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Replay events in arrival order under the watermark to count on-time and late interactions.

    Returns one row per product and window. An interaction is counted in `missed` if an earlier
    arrival for any product had already closed the window, and in `count` otherwise.
    """
    return lateness.replay_trends(_read_interactions(spark, tables))


def watermark_loss_by_delay(
    spark: SparkSession,
    tables: str,
    delays: Sequence[int] = (0, 1, 5, 20, 60, 300, 3600),
) -> DataFrame:
    """Count the events and alerts lost at each watermark delay, to weigh latency against data loss.

    Returns one row per delay in seconds. An interaction is `partly_late` if it is dropped from some
    of its windows and `fully_late` if dropped from all. An alert is lost if its on-time count is
    below the threshold.
    """
    return lateness.late_loss_by_watermark_delay(
        _read_interactions(spark, tables), delays
    )


def alert_release_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how long each window's alerts wait for the watermark before they can be emitted.

    Returns one row per `window_end` that has alerts. High latency means the watermark stalled
    because of low traffic or an ingest outage.
    """
    return lateness.compute_alert_latency(_read_interactions(spark, tables))


def future_clock_quarantine(
    spark: SparkSession, tables: str, allowed_lead_seconds: int = 5
) -> DataFrame:
    """Quarantine future-dated events and report the impact each would have on the trend job.

    A future-dated event advances the watermark and closes windows prematurely. Returns one row per
    quarantined event: its lead over ingest time, the number of valid interactions it would cause
    to be dropped from all their windows, and the ingest time of the last of those.
    """
    events = read_table(spark, tables, "promo_events")
    quarantined = quarantine_future_events(
        events, f"{create_scratch_folder(spark, 'clocks')}/events", allowed_lead_seconds
    )
    drop_stats = (
        lateness.attribute_dropped_interactions(trends.filter_interactions(events))
        .join(quarantined, "arrival_id", "left_anti")
        .groupBy(col("blamed").alias("arrival_id"))
        .agg(count("*").alias("losses"), F.max("ingest_time").alias("last_loss_at"))
    )
    return quarantined.join(drop_stats, "arrival_id", "left").select(
        "arrival_id",
        millis_between("ingest_time", "event_time").alias("lead_ms"),
        zeroifnull("losses").alias("lost_interactions"),
        "last_loss_at",
    )


def ingest_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find ingest gaps longer than one minute and count the events delayed by each.

    Returns one row per gap between consecutive arrivals. `held_events` counts events that occurred
    during the gap but arrived after it: high for an outage, near zero for an idle period.
    """
    return lateness.find_ingest_gaps(read_table(spark, tables, "shop_events"))


def alert_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Merge each product's per-window alerts into one episode per burst of activity.

    Overlapping or adjacent windows are merged, including across midnight. An episode's peak is its
    highest count, with ties broken by the earliest window.
    """
    return alert_review.merge_alert_episodes(trend_alerts(spark, tables))


def alert_sales_lift(spark: SparkSession, tables: str) -> DataFrame:
    """Compare sales ten minutes before and after each alert to check whether alerts predict demand.

    Returns one row per alert, with the product's purchases and revenue before the window start and
    from the window end onward. Sales within the window itself are excluded.
    """
    return alert_review.sales_around_alerts(_read_interactions(spark, tables))


def alert_threshold_sweep(
    spark: SparkSession,
    tables: str,
    window_lengths: Sequence[int] = (10, 20, 60),
    thresholds: Sequence[int] = (2, 3, 5, 10, 50),
) -> DataFrame:
    """Count the alerts that each combination of window length and threshold would have raised.

    Returns one row per combination, even if it never fires, with counts of non-empty `windows`,
    `alerts` and distinct alerted `products`. Use it to tune the settings against real traffic.
    """
    return alert_review.sweep_alert_settings(
        _read_interactions(spark, tables), window_lengths, thresholds
    )


def product_demand_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Detect hours in which a product's interactions spike above its own rolling baseline.

    A fixed threshold always fires on best sellers. Instead, an hour needs at least ten interactions
    and must exceed the mean of the preceding 24 hours by more than three standard deviations.
    """
    return products.detect_demand_spikes(_read_interactions(spark, tables))


def _read_interactions(spark: SparkSession, tables: str) -> DataFrame:
    return trends.filter_interactions(read_table(spark, tables, "shop_events"))
