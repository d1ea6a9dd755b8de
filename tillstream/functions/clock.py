"""UTC date arithmetic and ISO-8601 parsing and formatting.

Arguments are column names or SQL expressions. All calculations use Unix epoch offsets, so
results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    lit,
    to_timestamp,
    trunc,
)

from tillstream.dates import checked_day, day_after

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# The only timestamp format accepted from producers. Year 0000 is not a valid calendar year.
_UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z\z"
)


def epoch_period_index(timestamp: str, seconds: int) -> Column:
    """Return the index of the timestamp's epoch-aligned tumbling window of length `seconds`."""
    return expr(f"floor(unix_seconds({timestamp}) / {seconds})")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(
        epoch_period_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of the timestamp as a YYYY-MM-DD string."""
    return utc_date(timestamp).cast("string")


def utc_hour(timestamp: str) -> Column:
    """Return the UTC hour of the timestamp as a two-digit string."""
    return expr(
        f"lpad(pmod(unix_seconds({timestamp}), {SECONDS_PER_DAY}) div 3600, 2, '0')"
    )


def utc_week_start(timestamp: str) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return trunc(utc_date(timestamp), "week")


def utc_start_of_day(day: str) -> Column:
    """Return the timestamp of midnight UTC at the start of the given YYYY-MM-DD day."""
    return to_timestamp(lit(f"{checked_day(day)}T00:00:00Z"))


def is_ingested_between(first_day: str | None, last_day: str | None) -> Column:
    """Build an inclusive date filter on `ingest_time` that supports Parquet predicate pushdown."""
    predicate = lit(True)
    if first_day is not None:
        predicate &= col("ingest_time") >= utc_start_of_day(first_day)
    if last_day is not None:
        predicate &= col("ingest_time") < utc_start_of_day(day_after(last_day))
    return predicate


def add_seconds(timestamp: str, seconds: int) -> Column:
    """Add the given number of seconds to the timestamp."""
    if not seconds:
        return expr(timestamp)
    return expr(
        f"timestamp_micros(unix_micros({timestamp}) + {seconds * MICROS_PER_SECOND})"
    )


def millis_between(start: str, end: str) -> Column:
    """Return the milliseconds from `start` to `end`, rounded toward negative infinity."""
    return expr(
        f"unix_millis(timestamp_micros(unix_micros({end}) - unix_micros({start})))"
    )


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return expr(f"(unix_micros({end}) - unix_micros({start})) / 3.6e9")


def parse_utc_timestamp(text: str) -> Column:
    """Parse YYYY-MM-DDTHH:MM:SS[.fraction]Z, truncating to milliseconds; null if invalid."""
    return expr(f"""CASE WHEN {text} RLIKE r'{_UTC_TIMESTAMP_PATTERN}'
            THEN timestamp_millis(unix_millis(try_cast({text} AS TIMESTAMP))) END""")


def format_iso_seconds(timestamp: str) -> Column:
    """Format the timestamp as YYYY-MM-DDTHH:MM:SSZ."""
    timestamp_ntz = (
        f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01')"
    )
    return expr(f"replace(string({timestamp_ntz}), ' ', 'T') || 'Z'")
