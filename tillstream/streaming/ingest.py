"""Exactly-once ingestion of raw lines, without parsing or modifying them."""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillstream.sources.archive import RawArchive
from tillstream.sources.files import escape_lines, make_folder
from tillstream.streaming.runner import StreamRunConfig, get_or_create_checkpoint_value

ARCHIVE_ROLL_SECONDS = 10
HANDOFF_ROLL_SECONDS = 5


class FanoutQueries(NamedTuple):
    """The archive and handoff queries of a running ingest job."""

    archive: StreamingQuery
    handoff: StreamingQuery


def stream_lines(
    spark: SparkSession,
    folder: str,
    file_pattern: str = "*",
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the lines of text files as they appear in a folder, reading each file once.

    Producers must move files in once they are complete, or ensure that open files do not match
    `file_pattern`. A line's `ingest_time` is the modification time of its file.
    """
    make_folder(spark, folder)
    reader = spark.readStream.schema("line STRING").option(
        "pathGlobFilter", file_pattern
    )
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.text(folder).selectExpr(
        "_metadata.file_modification_time AS ingest_time", "line"
    )


def with_ingest_time(lines_df: DataFrame) -> DataFrame:
    """Set `ingest_time` to processing time, so that completed archive hours get no late rows."""
    return lines_df.withColumn("ingest_time", current_timestamp())


def filter_since_first_start(
    lines_df: DataFrame, start_time: datetime, checkpoint: str
) -> DataFrame:
    """Skip the backlog by keeping only lines ingested at or after the job's first start time.

    That time is saved with the checkpoint. A restart ignores the new `start_time`, so lines that
    arrived while the job was down are not lost.
    """
    first_start = get_or_create_checkpoint_value(
        lines_df.sparkSession,
        checkpoint,
        "start-time",
        start_time.astimezone(UTC).isoformat,
    )
    return lines_df.filter(col("ingest_time") >= datetime.fromisoformat(first_start))


def start_archiving(
    lines_df: DataFrame, archive: RawArchive, run_config: StreamRunConfig
) -> StreamingQuery:
    """Write each micro-batch of (`ingest_time`, `line`) rows to the archive as one roll."""
    # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
    rolls_df = lines_df.selectExpr(
        "ingest_time", "line", "unix_millis(current_timestamp()) AS roll"
    )
    writer = rolls_df.writeStream.foreachBatch(
        lambda batch_df, _: archive.write_rolls(batch_df)
    )
    return run_config.start(lines_df.sparkSession, writer)


def start_handoff(
    df: DataFrame, folder: str, run_config: StreamRunConfig, file_format: str = "text"
) -> StreamingQuery:
    """Write rows to an unpartitioned file sink whose metadata log exposes only committed files."""
    output_df = escape_lines(df) if file_format == "text" else df
    writer = output_df.writeStream.format(file_format).option("path", folder)
    return run_config.start(df.sparkSession, writer)


def start_fanout(
    lines_df: DataFrame,
    archive: RawArchive,
    handoff_folder: str,
    checkpoint: str,
    archive_roll_seconds: float | None = ARCHIVE_ROLL_SECONDS,
    handoff_roll_seconds: float | None = HANDOFF_ROLL_SECONDS,
) -> FanoutQueries:
    """Start two independent queries that copy every line to the archive and the handoff folder."""
    archive_config = StreamRunConfig(f"{checkpoint}/archive", archive_roll_seconds)
    handoff_config = StreamRunConfig(f"{checkpoint}/handoff", handoff_roll_seconds)
    return FanoutQueries(
        start_archiving(lines_df, archive, archive_config),
        start_handoff(lines_df.select("line"), handoff_folder, handoff_config),
    )
