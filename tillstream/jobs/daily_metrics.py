"""Publish daily product metrics. Runs are idempotent and safe to retry after a failure."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstream.dates import checked_day, yesterday
from tillstream.functions.clock import is_ingested_between, utc_date, utc_day
from tillstream.operators.metrics import (
    METRIC_FIELDS,
    revenue_sort_order,
    daily_product_metrics,
    daily_totals,
    metrics_from_totals,
)
from tillstream.operators.wire import decode_events
from tillstream.scratch import materialize
from tillstream.sources.archive import ExternalHourlyArchive, RawArchive
from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.warehouse import MetricsTable

PREVIEW_ROWS = 50

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EventCounts:
    """Counts of the archive lines a run parsed successfully, and of those with a product ID."""

    valid_events: int
    product_events: int


def run_daily_metrics(
    archive: RawArchive | ExternalHourlyArchive,
    table: MetricsTable,
    day: str | None = None,
    preview_rows: int = PREVIEW_ROWS,
) -> EventCounts:
    """Publish metrics for one archive day (default: yesterday) and show the top rows by revenue."""
    day = yesterday() if day is None else checked_day(day)
    counts = publish_archive_days(archive, table, [day])
    if preview_rows:
        table.read(day).orderBy(*revenue_sort_order()).show(
            preview_rows, truncate=False
        )
    return counts


def publish_archive_days(
    archive: RawArchive | ExternalHourlyArchive,
    table: MetricsTable,
    days: Sequence[str],
) -> EventCounts:
    """Recompute and overwrite the metrics for `days` from the archive, parsing each line once.

    Events are assigned to a day by their archive partition, regardless of event time.
    """
    events = decode_events(archive.read(days), METRIC_FIELDS)
    totals = daily_totals(events, col("archive_date")).persist()
    try:
        table.publish(metrics_from_totals(totals), replacing=days)
        counts = EventCounts(
            *totals.selectExpr(
                "coalesce(sum(events), 0)",
                "coalesce(sum(events) FILTER (WHERE product_id IS NOT NULL), 0)",
            ).first()
        )
    finally:
        totals.unpersist()
    log.info("published %s to %s from %s", ", ".join(days), table.name, counts)
    return counts


def publish_event_history(
    events: DataFrame,
    table: MetricsTable,
    first_day: str | None = None,
    last_day: str | None = None,
) -> None:
    """Backfill metrics from typed events by ingest date, optionally limited to a date range.

    Existing rows are deleted for days in the range that have no product events. An omitted bound
    defaults to the earliest or latest ingest date, which preserves days from other sources.
    """
    events_in_range = events.filter(is_ingested_between(first_day, last_day))
    stored_days = table.stored_days()
    if stored_days and not (first_day and last_day):
        bounds = utc_day("min(ingest_time)"), utc_day("max(ingest_time)")
        min_day, max_day = events_in_range.select(*bounds).first()
        first_day, last_day = (
            first_day or min_day or last_day,
            last_day or max_day or first_day,
        )
    days_to_replace = [
        day for day in stored_days if first_day and first_day <= day <= last_day
    ]
    table.publish(
        daily_product_metrics(events_in_range, utc_date("ingest_time")), days_to_replace
    )


def refresh_stale_days(archive: RawArchive, table: MetricsTable) -> list[str]:
    """Publish and return the days whose archive version has changed since the last refresh.

    Versions are recorded only after the metrics are written, so an interrupted run can be retried.
    """
    schema = "archive_date STRING, version BIGINT"
    version_table = KeyedTable(
        table.spark, f"{table.path}_versions", schema, ["archive_date"]
    )
    changed_versions = materialize(archive.versions().subtract(version_table.read()))
    stale_days = sorted(row.archive_date for row in changed_versions.collect())
    table.register()
    if stale_days:
        publish_archive_days(archive, table, stale_days)
        version_table.upsert(changed_versions)
    return stale_days
