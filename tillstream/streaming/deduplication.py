"""Streaming deduplication of redelivered events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from tillstream.streaming.runner import StreamRunConfig, append_batch


def start_deduplication(
    events_df: DataFrame, folder: str, run: StreamRunConfig
) -> StreamingQuery:
    """Append the first arrival of each event ID to a folder, along with all events without an ID.

    `dropDuplicates` would keep an arbitrary duplicate within a batch and shuffle all of them to one
    task. Instead, the state tracks only the first arrival of each ID, and only that event is
    emitted. State never expires, because duplicates may arrive days later.
    """
    first_arrivals_df = (
        events_df.filter("event_id != ''")
        .withColumn("batch_time", current_timestamp())
        .groupBy("event_id")
        .agg(F.min(struct("batch_time", "ingest_time", "arrival_id")).alias("arrival"))
        .select("arrival.arrival_id")
    )

    def write_deduplicated_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each first arrival has an extra marker row with a null event. A window detects it in one
        # pass, whereas a self-join would require caching the batch or update the state twice.
        window = Window.partitionBy("arrival_id")
        is_first = count("arrival_id").over(window) > count("event").over(window)
        deduplicated_df = batch_df.withColumn("is_first", is_first).filter(
            "if(is_first, event IS NOT NULL, event.event_id IS NULL OR event.event_id = '')"
        )
        append_batch(deduplicated_df.select("arrival_id", "event.*"), batch_id, folder)

    # Pack the event fields into a struct so that `first_arrivals_df` rows stay narrow when sorted.
    event_struct = struct(*events_df.drop("arrival_id").columns).alias("event")
    combined_df = events_df.select(event_struct, "arrival_id").unionByName(
        first_arrivals_df, allowMissingColumns=True
    )
    writer = combined_df.writeStream.outputMode("update").foreachBatch(
        write_deduplicated_batch
    )
    return run.start(events_df.sparkSession, writer)
