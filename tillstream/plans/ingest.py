"""Ingest and archive raw log lines."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.clock import epoch_period_index
from tillstream.jobs.event_history import load_event_history
from tillstream.operators.wire import EVENT_FIELDS
from tillstream.plans._stores import create_temp_system
from tillstream.scratch import create_scratch_folder
from tillstream.sources.archive import DEFAULT_FILE_BYTES
from tillstream.sources.files import read_lines
from tillstream.sources.handoff import deliver_finished_files, read_ready
from tillstream.sources.tables import read_table, stream_table
from tillstream.streaming.ingest import filter_since_first_start, start_handoff
from tillstream.streaming.runner import (
    TRIGGER_AVAILABLE_NOW,
    StreamRunConfig,
    await_all,
)


def ingest_fanout_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the event log to the hourly archive and the handoff directory, then read both back.

    Each line is returned unmodified once per `sink`, even if blank or malformed. `ingest_date` and
    `ingest_hour` are only set for archive rows.
    """
    system = create_temp_system(spark)
    lines = stream_table(spark, tables, "event_log")
    await_all(*system.start_ingest(lines, TRIGGER_AVAILABLE_NOW, TRIGGER_AVAILABLE_NOW))
    archive_lines = system.archive.read().selectExpr(
        "'archive' AS sink",
        "archive_date AS ingest_date",
        "archive_hour AS ingest_hour",
        "line",
    )
    handoff_lines = read_lines(spark, system.handoff_folder).selectExpr(
        "'handoff' AS sink", "line"
    )
    return archive_lines.unionByName(handoff_lines, allowMissingColumns=True)


def ingest_from_start_time(
    spark: SparkSession,
    tables: str,
    start_time: datetime = datetime(2025, 4, 4, 15, tzinfo=UTC),
) -> DataFrame:
    """Ingest only the lines that arrive at or after `start_time`, skipping the backlog.

    The filter uses ingest time rather than event time, so late events that arrive after the start
    are kept. The rows are read back from the stream's output directory.
    """
    output_dir = create_scratch_folder(spark, "lines")
    checkpoint = create_scratch_folder(spark, "checkpoint")
    lines = filter_since_first_start(
        stream_table(spark, tables, "event_log"), start_time, checkpoint
    )
    await_all(
        start_handoff(
            lines, output_dir, StreamRunConfig(checkpoint), file_format="parquet"
        )
    )
    return spark.read.schema(lines.schema).parquet(output_dir)


def finished_files_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Deliver lines from rolled files, skipping each directory's newest, which may still be open.

    One row per delivered line, with its `folder` and `file_name`. Files are ordered by modification
    time because their names do not reflect their age.
    """
    ready_dir = create_scratch_folder(spark, "ready")
    deliver_finished_files(read_table(spark, tables, "handoff_files"), ready_dir)
    return read_ready(spark, ready_dir).select("folder", "file_name", "line")


def history_backfill_job(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the archive with the latest upload of each history file, then read it back.

    Files are keyed by date, hour and name. A re-upload overwrites all of a file's lines, so a
    correction is never appended to the previous version. One row per stored line.
    """
    archive = create_temp_system(spark).archive
    archive.backfill(read_table(spark, tables, "history_lines"))
    return archive.read().select("archive_date", "archive_hour", "file_name", "line")


def archive_day_scan(
    spark: SparkSession, tables: str, day: str = "2025-04-04"
) -> DataFrame:
    """Archive all live and backfilled lines, then read only the partitions for `day`.

    One row per stored line; `origin` is 'live' or 'backfill'. This is the daily job's input.
    """
    archive = create_temp_system(spark).archive
    archive.store(read_table(spark, tables, "event_log"))
    archive.backfill(read_table(spark, tables, "history_lines"))
    return archive.read([day]).select("origin", "archive_hour", "line")


def archive_compaction(
    spark: SparkSession,
    tables: str,
    roll_seconds: int = 1200,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Archive the event log as small files, compact each hourly partition, and report statistics.

    Frequent file rolling produces files too small to read efficiently. One row per hour, with line
    and byte counts from the compacted files and the file count before and after compaction.
    """
    archive = create_temp_system(spark).archive
    roll_start_ms = (
        epoch_period_index("ingest_time", roll_seconds) * roll_seconds * 1000
    )
    archive.store(read_table(spark, tables, "event_log"), roll_start_ms)
    partition_cols = ["archive_date", "archive_hour"]
    file_counts_before = archive.compact(file_bytes=file_bytes).selectExpr(
        *partition_cols, "files AS files_before"
    )
    return (
        archive.live_contents()
        .join(file_counts_before, partition_cols)
        .selectExpr(
            "archive_date AS ingest_date",
            "archive_hour AS ingest_hour",
            "lines",
            "distinct_lines",
            "line_bytes",
            "files_before",
            "files AS files_after",
        )
    )


def archive_to_event_history_job(spark: SparkSession, tables: str) -> DataFrame:
    """Archive live and backfilled lines, parse them once into a typed history, and read it back.

    One row per parseable line, with its exact ingest time, or the start of the hour if backfilled.
    The history has the schema of `shop_events`, so every other analysis can run on it.
    """
    archive = create_temp_system(spark).archive
    history_dir = create_scratch_folder(spark, "tables")
    archive.store(read_table(spark, tables, "event_log"))
    archive.backfill(read_table(spark, tables, "history_lines"))
    load_event_history(archive, history_dir, archive.days())
    return read_table(spark, history_dir, "shop_events").select(
        "ingest_time", *EVENT_FIELDS
    )
