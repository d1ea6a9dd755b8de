"""Decode, encode and validate events in the wire format."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.quarantine import quarantine_events, quarantine_lines
from tillstream.operators import quality, wire
from tillstream.operators.trends import decode_interactions
from tillstream.scratch import create_scratch_folder
from tillstream.sources.files import write_lines
from tillstream.sources.tables import read_table


def decode_events(spark: SparkSession, tables: str) -> DataFrame:
    """Decode each log line that is exactly one JSON object into a typed event.

    Other lines are silently dropped. String fields are not validated or trimmed, and `event_time`
    remains a string. Missing fields and unparseable numbers are null.
    """
    return wire.decode_events(
        read_table(spark, tables, "event_log").drop("ingest_time")
    )


def encode_events(spark: SparkSession, tables: str) -> DataFrame:
    """Export the event history as JSON Lines files for replay or backfill, and return the lines.

    Lines are compact JSON with explicit nulls and millisecond timestamps, so events round-trip
    through decoding. One row per `arrival_id`.
    """
    lines = wire.encode_events(
        read_table(spark, tables, "shop_events").drop("ingest_time")
    )
    write_lines(lines, create_scratch_folder(spark, "export"))
    return lines


def event_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count lines, valid events and product events per archive day.

    These are the counts that the daily job logs, computed for all days. Gaps between the three
    counts indicate malformed lines or events without a product.
    """
    return quality.count_daily_lines(read_table(spark, tables, "event_log"))


def product_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the logged clicks, cart adds and purchases that the trend job accepts.

    Each line needs an event ID, a product and a UTC timestamp ending in Z. Timestamps are truncated
    to milliseconds. Lines are not deduplicated.
    """
    return decode_interactions(
        read_table(spark, tables, "event_log").drop("ingest_time")
    )


def rejected_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine the log lines that the jobs would drop silently; return each with its reason.

    The `reason` is the first of 'blank', 'malformed', 'missing_field' and 'bad_time' that applies.
    `counted_in_metrics` flags lines that the daily job still counts, as it only requires a product.
    """
    quarantine_path = f"{create_scratch_folder(spark, 'quarantine')}/lines"
    quarantined = quarantine_lines(
        read_table(spark, tables, "event_log"), quarantine_path
    )
    return quarantined.select("line_id", "reason", "counted_in_metrics", "line")


def event_rule_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine events that fail the validation rules for their type; return the violations.

    One row per `arrival_id` and `field`. `problem` is 'missing', 'empty' or, for `event_type` only,
    'unknown'. Valid events are written to a clean table.
    """
    quarantine_path = f"{create_scratch_folder(spark, 'quarantine')}/events"
    quarantined = quarantine_events(
        read_table(spark, tables, "shop_events"), quarantine_path
    )
    return quarantined.selectExpr("arrival_id", "inline(violations)")


def schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the JSON keys and value types received each day against the expected schema.

    One row per day, top-level `field` and `json_type`, with its number of `lines`. A new unexpected
    row is an early sign that a producer has changed its schema.
    """
    return quality.profile_fields(read_table(spark, tables, "event_log"))


def batch_stream_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile event counts between the daily batch job and the streaming trend job.

    Per day and product, `batch_events` is split into the `stream_events` that both jobs accept and
    those excluded for their event type, a missing ID or an invalid timestamp, in that order.
    """
    return quality.reconcile_jobs(read_table(spark, tables, "event_log"))
