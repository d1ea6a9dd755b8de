"""Plans that publish the daily product metrics and query them through the catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillstream.functions.clock import utc_start_of_day, utc_date
from tillstream.functions.measures import to_money, round_to_cents, total
from tillstream.jobs.daily_metrics import (
    publish_archive_days,
    publish_event_history,
    run_daily_metrics,
)
from tillstream.operators import metrics
from tillstream.plans._stores import create_temp_system
from tillstream.sources.tables import read_table, stream_table
from tillstream.sources.warehouse import list_columns
from tillstream.streaming.replay import split_at_timestamps


def daily_metrics_job(
    spark: SparkSession, tables: str, day: str = "2025-04-04"
) -> DataFrame:
    """Archive the event log, run the daily job for one day, and return the published metrics.

    Returns one row per product and category from the catalog table. The job reads only that day's
    partitions, logs its event counts and prints the top products by revenue.
    """
    system = create_temp_system(spark)
    system.archive.store(read_table(spark, tables, "event_log"))
    run_daily_metrics(system.archive, system.metrics, day)
    return system.metrics.read(day)


def backfill_to_report_job(
    spark: SparkSession, tables: str, day: str = "2025-04-04"
) -> DataFrame:
    """Backfill history into the archive, publish one day, and return its revenue report.

    The report queries the catalog table for every product and category that day, ordered by
    revenue. A line present in both the live archive and the backfill is counted twice.
    """
    system = create_temp_system(spark)
    system.archive.store(read_table(spark, tables, "event_log"))
    system.archive.backfill(read_table(spark, tables, "history_lines"))
    publish_archive_days(system.archive, system.metrics, [day])
    return system.metrics.revenue_report(day)


def daily_partition_rewrite(
    spark: SparkSession,
    tables: str,
    rerun_days: Sequence[str] = ("2025-04-02", "2025-04-04"),
) -> DataFrame:
    """Publish all live days, backfill history, and overwrite only the `rerun_days` partitions.

    Returns the whole table. Backfilled data for other days stays unpublished, so a backfill never
    changes published metrics unexpectedly.
    """
    system = create_temp_system(spark)
    system.archive.store(read_table(spark, tables, "event_log"))
    publish_archive_days(system.archive, system.metrics, system.archive.days())
    system.archive.backfill(read_table(spark, tables, "history_lines"))
    publish_archive_days(system.archive, system.metrics, rerun_days)
    return system.metrics.read()


def ingest_to_alerts_and_metrics_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run ingestion, trend alerts and daily metrics, then full outer join alerts with sales.

    Returns one row per `day` and product, with missing values filled with zero. Sales are dated by
    ingest time, and alerts by window start.
    """
    system = create_temp_system(spark)
    system.catch_up(stream_table(spark, tables, "event_log"))
    return system.alerts_beside_sales()


def daily_metrics_range(
    spark: SparkSession,
    tables: str,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Publish metrics for a date range, or the full event history, in a single run.

    Returns one row per ingest day, product and category, read back through the catalog. The result
    is the same as running each day separately.
    """
    table = create_temp_system(spark).metrics
    publish_event_history(
        read_table(spark, tables, "shop_events"), table, first_day, last_day
    )
    return table.read()


def top_products(spark: SparkSession, tables: str, limit: int = 50) -> DataFrame:
    """Return each day's top products by revenue, with all their metrics.

    Ties are broken by product and category, so `position` has no gaps or duplicates. A product that
    appears in two categories is ranked once for each.
    """
    events_df = read_table(spark, tables, "shop_events")
    daily_metrics_df = metrics.daily_product_metrics(events_df, utc_date("ingest_time"))
    return metrics.top_products(daily_metrics_df, limit)


def catalog_listing(
    spark: SparkSession, tables: str, database: str | None = None
) -> DataFrame:
    """Publish the metrics, re-register the table, and list the database's tables and columns.

    Returns one row per column, read from the catalog. This shows the schema that SQL users see and
    that registration is idempotent.
    """
    table = create_temp_system(spark, database).metrics
    publish_event_history(read_table(spark, tables, "shop_events"), table)
    table.register()
    return list_columns(spark, table.database)


def catalog_partition_recovery(
    spark: SparkSession, tables: str, unregistered_from: str = "2025-03-17"
) -> DataFrame:
    """Write later days as unregistered partitions, recover them, and query the daily totals.

    Partitions copied or restored into the table directory are not visible to SQL until they are
    recovered in the catalog. No data is rewritten.
    """
    table = create_temp_system(spark).metrics
    earlier_df, later_df = split_at_timestamps(
        read_table(spark, tables, "shop_events"), utc_start_of_day(unregistered_from)
    )
    publish_event_history(earlier_df, table)
    table.write_partitions(
        metrics.daily_product_metrics(later_df, utc_date("ingest_time"))
    )
    table.recover_partitions()
    grouped_by_day = table.read().groupBy("reference_date")
    return grouped_by_day.agg(
        count("*").alias("metric_rows"),
        F.sum("purchases").alias("purchases"),
        round_to_cents(total(to_money(col("revenue")))).alias("revenue"),
    )
