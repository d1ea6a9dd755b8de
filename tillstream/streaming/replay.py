"""Replay stored rows through a streaming job batch by batch, for example to reprocess history."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tillstream.scratch import create_scratch_folder
from tillstream.streaming.runner import await_all

_SAMPLES_PER_PART = 500


def split_at_timestamps(df: DataFrame, *timestamps: Column) -> list[DataFrame]:
    """Split rows by `ingest_time`, starting a new batch at each of the ascending timestamps."""
    return _split_at_boundaries(df, col("ingest_time"), timestamps)


def split_evenly(
    df: DataFrame, num_batches: int, id_column: str = "arrival_id"
) -> list[DataFrame]:
    """Split rows into consecutive batches of similar size, ordered by `ingest_time`, then ID."""
    sort_key = expr(f"array(unix_micros(ingest_time), {id_column})")
    hash_ordered_df = df.select(sort_key.alias("arrival")).orderBy(xxhash64("arrival"))
    sample = sorted(
        row.arrival for row in hash_ordered_df.take(num_batches * _SAMPLES_PER_PART)
    )
    boundaries = [
        sample[len(sample) * i // num_batches] for i in range(1, num_batches) if sample
    ]
    return _split_at_boundaries(
        df, sort_key, [lit(start).cast("array<bigint>") for start in boundaries]
    )


def replay(
    batches: Sequence[DataFrame],
    start_job: Callable[[DataFrame], StreamingQuery | Sequence[StreamingQuery]],
) -> None:
    """Write the batches to a landing folder one at a time, running the job to completion on each.

    The job therefore stops and resumes from its checkpoint between consecutive batches.
    """
    spark = batches[0].sparkSession
    landing_folder = create_scratch_folder(spark, "replay")
    for batch_df in batches:
        batch_df.write.mode("append").parquet(landing_folder)
        queries = start_job(
            spark.readStream.schema(batch_df.schema).parquet(landing_folder)
        )
        await_all(*(queries if isinstance(queries, Sequence) else [queries]))


def _split_at_boundaries(
    df: DataFrame, sort_key: Column, boundaries: Sequence[Column]
) -> list[DataFrame]:
    batches = []
    for start, end in pairwise([None, *boundaries, None]):
        batch_df = df if start is None else df.filter(sort_key >= start)
        batches.append(batch_df if end is None else batch_df.filter(sort_key < end))
    return batches
