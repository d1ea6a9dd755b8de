"""Plans that run the streaming trend jobs on stored data. Windows left open emit no rows."""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from tillstream.functions.clock import utc_start_of_day
from tillstream.operators.trends import (
    INTERACTION_FIELDS,
    TREND_SCHEMA,
    filter_interactions,
)
from tillstream.plans._stores import create_temp_run, create_temp_system
from tillstream.scratch import materialize, create_scratch_folder
from tillstream.sources.files import read_folder, write_lines
from tillstream.sources.tables import read_table, stream_table
from tillstream.streaming import trends
from tillstream.streaming.replay import replay, split_at_timestamps, split_evenly
from tillstream.streaming.runner import TRIGGER_AVAILABLE_NOW, await_all

_WAVE_STARTS = tuple(
    datetime(2025, 4, 6, 18, *time, tzinfo=UTC) for time in ((0, 45), (3, 0), (20, 45))
)


def trend_alert_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the event log as JSON Lines files, run the trend job, and return its alert table.

    The files are processed in a single batch, so no event is late. Returns one row per product and
    closed window with at least three interactions; the job also logs windows below that threshold.
    """
    system = create_temp_system(spark)
    write_lines(read_table(spark, tables, "event_log"), system.handoff_folder)
    await_all(system.start_trends(poll_seconds=TRIGGER_AVAILABLE_NOW))
    return system.alerts.read()


def trend_alert_restart(
    spark: SparkSession, tables: str, stop_day: str = "2025-03-17"
) -> DataFrame:
    """Stop the trend job at midnight, resume it from its checkpoint, and return the alert table.

    Windows that closed before the restart stay closed, so later events only count toward windows
    that are still open. The result matches an uninterrupted run over the same two batches.
    """
    events_df = _load_stored_events(spark, tables)
    alert_table = trends.get_alert_table(
        spark, create_scratch_folder(spark, "warehouse")
    )
    log_dir = create_scratch_folder(spark, "log")
    run = create_temp_run(spark)
    replay(
        split_at_timestamps(events_df, utc_start_of_day(stop_day)),
        lambda events: trends.start_trend_alerts(
            filter_interactions(events), alert_table, log_dir, run
        ),
    )
    return alert_table.read()


def handoff_to_alert_cells_job(spark: SparkSession, tables: str) -> DataFrame:
    """Compute alerts from the completed rolled files and export them to the cell store.

    Each alert is written as four string cells, with retries. Returns one row per cell with its
    stored value.
    """
    system = create_temp_system(spark)
    system.export_alerts(
        [read_table(spark, tables, "handoff_files")], system.cells.writer
    )
    return system.cells.read()


def live_alert_export_job(
    spark: SparkSession, tables: str, wave_starts: Sequence[datetime] = _WAVE_STARTS
) -> DataFrame:
    """Feed rolled files to a running export in waves and record when each cell is first written.

    The first wave contains the files last modified before `wave_starts[0]`. Returns one row per
    stored cell; `wave` is the 1-based index of the wave after which it first appeared in the store.
    """
    system = create_temp_system(spark)
    files_df = read_table(spark, tables, "handoff_files")
    snapshots = []

    def iter_file_listings() -> Iterator[DataFrame]:
        partial_listings = [
            files_df.filter(col("modified_at") < start) for start in wave_starts
        ]
        for wave, listing_df in enumerate([*partial_listings, files_df], 1):
            yield listing_df
            snapshots.append(
                materialize(system.cells.read().withColumn("wave", lit(wave)))
            )

    system.export_alerts(iter_file_listings(), system.cells.writer)
    grouped_cells = reduce(DataFrame.union, snapshots).groupBy("row_key", "column_name")
    return grouped_cells.agg(
        max_by("value", "wave").alias("value"), F.min("wave").alias("wave")
    )


def stream_trend_log(spark: SparkSession, tables: str) -> DataFrame:
    """Return the JSON log line for each closed window, including those below the alert threshold.

    Each product and window is logged once. Use the log to see why an alert did not fire.
    """
    log_dir = create_scratch_folder(spark, "log")
    run = create_temp_run(spark)
    await_all(
        trends.start_trend_log(_read_interaction_stream(spark, tables), log_dir, run)
    )
    log_df = read_folder(spark, log_dir, trends.TREND_LOG_SCHEMA)
    return log_df.select("product_id", "window_end", "line")


def stream_trends_with_late_events(
    spark: SparkSession, tables: str, batches: int = 4
) -> DataFrame:
    """Compute windowed counts over several batches, dropping late events for closed windows.

    Events are replayed in arrival order. Counts include all on-time interactions, plus late ones
    in the same batch as the event that advanced the watermark past them.
    """
    events_df = _load_stored_events(spark, tables)
    output_dir = create_scratch_folder(spark, "trends")
    run = create_temp_run(spark)
    replay(
        split_evenly(events_df, batches),
        lambda events: trends.start_trend_counts(
            filter_interactions(events), output_dir, run
        ),
    )
    return read_folder(spark, output_dir, TREND_SCHEMA)


def stream_top_trending(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top three alerting products by interaction count for each closed window.

    Ties are broken by product id. A window with fewer alerting products has fewer rows.
    """
    output_dir = create_scratch_folder(spark, "board")
    run = create_temp_run(spark)
    await_all(
        trends.start_leaderboard(
            _read_interaction_stream(spark, tables), output_dir, run
        )
    )
    return read_folder(spark, output_dir, trends.LEADERBOARD_SCHEMA)


def stream_category_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Find trending categories, taking the category from the price list instead of the event.

    Returns one row per category and closed window with at least three interactions, including the
    number of distinct `products`. Products without a listed category are grouped under 'unknown'.
    """
    output_dir = create_scratch_folder(spark, "categories")
    run = create_temp_run(spark)
    interactions = _read_interaction_stream(spark, tables)
    price_list = read_table(spark, tables, "price_list")
    await_all(trends.start_category_trends(interactions, price_list, output_dir, run))
    return read_folder(spark, output_dir, trends.CATEGORY_TREND_SCHEMA)


def _read_interaction_stream(spark: SparkSession, tables: str) -> DataFrame:
    return filter_interactions(stream_table(spark, tables, "shop_events"))


def _load_stored_events(spark: SparkSession, tables: str) -> DataFrame:
    events_df = read_table(spark, tables, "shop_events")
    return events_df.select("ingest_time", "arrival_id", *INTERACTION_FIELDS)
