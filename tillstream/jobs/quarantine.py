"""Quarantine invalid raw lines and events.

Each job validates its input in a single pass and writes a new folder with two Parquet partitions,
`verdict=accepted` and `verdict=quarantined`. Every row goes to exactly one of them.
"""

from pyspark.sql import DataFrame

from tillstream.functions.clock import MICROS_PER_SECOND
from tillstream.operators.quality import with_rejection_reason, with_violations
from tillstream.operators.trends import DEFAULT_TRENDS


def quarantine_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Quarantine malformed or incomplete raw lines and return them with a `reason` column."""
    return _split_quarantined(
        with_rejection_reason(lines), "reason IS NOT NULL", folder
    )


def quarantine_events(events: DataFrame, folder: str) -> DataFrame:
    """Quarantine events that fail validation for their type and return them with `violations`."""
    return _split_quarantined(with_violations(events), "size(violations) > 0", folder)


def quarantine_future_events(
    events: DataFrame,
    folder: str,
    allowed_lead_seconds: int = DEFAULT_TRENDS.delay_seconds,
) -> DataFrame:
    """Quarantine and return events timestamped over `allowed_lead_seconds` after their ingest time.

    Both partitions keep the schema of `events`, so a trend job can stream the accepted rows.
    """
    lead_micros = "unix_micros(event_time) - unix_micros(ingest_time)"
    return _split_quarantined(
        events, f"{lead_micros} > {allowed_lead_seconds * MICROS_PER_SECOND}", folder
    )


def _split_quarantined(df: DataFrame, invalid_condition: str, folder: str) -> DataFrame:
    labeled_df = df.selectExpr(
        "*", f"if({invalid_condition}, 'quarantined', 'accepted') AS verdict"
    )
    labeled_df.write.partitionBy("verdict").parquet(folder)
    written_df = df.sparkSession.read.schema(labeled_df.schema).parquet(folder)
    return written_df.filter("verdict = 'quarantined'").drop("verdict")
