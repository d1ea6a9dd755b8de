"""Utilities for starting and awaiting streaming queries and writing micro-batches exactly once."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.session import overriding
from tillstream.sources.files import exists, read_text_file, write_text_file

# Sentinel for `period_seconds`: process all available input, then stop.
TRIGGER_AVAILABLE_NOW = None

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

_ROCKSDB_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only the state changes from each micro-batch.
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only used in progress reports and costs an extra read per write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

# Use a single global watermark. Otherwise a closed window still accepts late events in the next
# micro-batch, unless an idle period or restart occurs first. This is safe because no query here
# has more than one stateful operator.
_GLOBAL_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamRunConfig:
    """Checkpoint and trigger configuration for a streaming query.

    Attributes:
        checkpoint: Checkpoint location on shared storage. A restarted query resumes from it.
        period_seconds: Trigger interval in seconds, or `TRIGGER_AVAILABLE_NOW`.
    """

    checkpoint: str
    period_seconds: float | None = TRIGGER_AVAILABLE_NOW

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        *,
        watermark_releases_rows: bool = False,
    ) -> StreamingQuery:
        """Start or resume the query. Streaming configs set on the session take precedence.

        Set `watermark_releases_rows` if the query emits rows when the watermark advances, so that
        a no-data micro-batch runs after each advance. Other queries only evict state at that
        point, which can wait for the next batch with input.
        """
        if self.period_seconds is TRIGGER_AVAILABLE_NOW:
            writer = writer.trigger(availableNow=True)
        else:
            interval = f"{round(self.period_seconds * 1000)} milliseconds"
            writer = writer.trigger(processingTime=interval)
        defaults = _GLOBAL_WATERMARK_CONF | _ROCKSDB_STATE_STORE_CONF
        defaults["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
            watermark_releases_rows
        )
        # A query copies the session config when it starts.
        with _query_start_lock:
            missing_conf = {
                key: defaults[key]
                for key in defaults
                if spark.conf.get(key, None) is None
            }
            with overriding(spark, missing_conf):
                return writer.option("checkpointLocation", self.checkpoint).start()


def get_or_create_checkpoint_value(
    spark: SparkSession, checkpoint: str, name: str, value_factory: Callable[[], str]
) -> str:
    """Return a value persisted in the checkpoint across restarts, creating it on first use."""
    path = f"{checkpoint}/{name}"
    if not exists(spark, path):
        write_text_file(spark, path, value_factory())
    return read_text_file(spark, path)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def get_batch_label(batch_df: DataFrame, batch_id: int) -> str:
    """Return an idempotency key unique to this micro-batch and stable across replays.

    Must be called inside `foreachBatch`.
    """
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}.{batch_id}"


def append_batch(
    rows: DataFrame, batch_id: int, folder: str, split_by: Sequence[str] = ()
) -> DataFrame:
    """Append a micro-batch to a Parquet directory and return a DataFrame over the written files.

    Must be called inside `foreachBatch`. The write is idempotent: a replayed batch overwrites its
    own files. Output is partitioned by the `split_by` columns to allow partition pruning.
    """
    batch_path = f"{folder}/{get_batch_label(rows, batch_id)}"
    rows.write.mode("overwrite").partitionBy(*split_by).parquet(batch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(batch_path)
