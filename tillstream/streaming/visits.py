"""Incremental sessionization of streaming events into user visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.measures import MONEY_TYPE, round_to_cents
from tillstream.operators.shoppers import merge_visits, build_partial_visits
from tillstream.sources.keyed_table import KeyedTable
from tillstream.streaming.runner import StreamRunConfig, get_batch_label

_VISIT_SCHEMA = f"""
    user_id STRING, start TIMESTAMP, end TIMESTAMP, events BIGINT, purchases BIGINT,
    revenue {MONEY_TYPE}"""


class VisitTracker:
    """Maintains a table of visits: user sessions with no gap longer than the inactivity timeout.

    Spark's session windows emit a visit only after it has ended, and drop late events. This class
    merges each micro-batch into the stored visits instead, so open visits are visible immediately
    and a late event can still extend a visit or merge two visits into one.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, idle_seconds: int = 30 * 60
    ) -> None:
        self._visits = KeyedTable(
            spark, f"{base_path}/visits", _VISIT_SCHEMA, ["user_id", "end"]
        )
        self._idle_seconds = idle_seconds

    def start(
        self, events_df: DataFrame, run_config: StreamRunConfig
    ) -> StreamingQuery:
        """Start or resume consuming a stream of events."""
        writer = events_df.writeStream.foreachBatch(self._merge)
        return run_config.start(events_df.sparkSession, writer)

    def read(self) -> DataFrame:
        """Return all visits, including those that are still open."""
        visits_df = self._visits.read().withColumn("revenue", round_to_cents("revenue"))
        return visits_df.withColumnsRenamed(
            {"start": "visit_start", "end": "visit_end"}
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_label = get_batch_label(batch_df, batch_id)
        if self._visits.has_applied(batch_label):
            return
        partial_visits_df = build_partial_visits(batch_df, self._idle_seconds).persist()
        try:
            min_start_seconds = partial_visits_df.select(
                unix_seconds(F.min("start"))
            ).first()[0]
            if min_start_seconds is None:
                return
            # The predicate on `end` is pushed down to the Parquet scan to skip older visits' files.
            recent_predicate = (
                f"end >= timestamp_seconds({min_start_seconds - self._idle_seconds})"
            )
            candidate_visits_df = self._visits.read(
                lambda visits_df: visits_df.filter(recent_predicate).join(
                    partial_visits_df, "user_id", "left_semi"
                )
            )
            merged_df = merge_visits(
                candidate_visits_df.unionByName(partial_visits_df), self._idle_seconds
            )
            self._visits.upsert(
                merged_df, withdrawing=candidate_visits_df, label=batch_label
            )
        finally:
            partial_visits_df.unpersist()
