"""Load the raw archive into the typed event history table used by downstream analyses.

Parsing JSON is far more expensive than scanning Parquet, so each archive day is parsed once here.
"""

from collections.abc import Sequence

from pyspark.sql.functions import xxhash64

from tillstream.functions.clock import parse_utc_timestamp
from tillstream.operators.ordered import with_row_number
from tillstream.operators.wire import EVENT_FIELDS, decode_events
from tillstream.scratch import materialize
from tillstream.sources.archive import RawArchive
from tillstream.sources.files import overwrite_partitions
from tillstream.sources.tables import table_path

_IDS_PER_DAY = 10**12


def load_event_history(
    archive: RawArchive, tables_root: str, days: Sequence[str]
) -> None:
    """Overwrite the `shop_events` partitions for `days` with the parseable archive lines.

    No validation is applied: duplicates are kept, and malformed timestamps or numbers become null.
    `arrival_id` combines the archive date with the event's row number within that date, ordered by
    ingest time and then content hash, so it is independent of file layout and of other loaded days.
    """
    lines = archive.arrivals(days).withColumn("digest", xxhash64("line"))
    events = materialize(
        decode_events(lines).withColumn("event_time", parse_utc_timestamp("event_time"))
    )
    history = with_row_number(
        events, ["archive_date"], ["ingest_time", "digest", "copy"]
    ).selectExpr(
        f"unix_date(date(archive_date)) * {_IDS_PER_DAY}L + position AS arrival_id",
        "ingest_time",
        *EVENT_FIELDS,
        "archive_date",
    )
    overwrite_partitions(
        history, table_path(tables_root, "shop_events"), "parquet", ["archive_date"]
    )
