"""Process shoppers' data erasure (right to be forgotten) requests."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode, split, when

from tillstream.operators.wire import parse_lines
from tillstream.scratch import materialize
from tillstream.sources.archive import RawArchive

log = logging.getLogger(__name__)


def erase_shoppers(archive: RawArchive, requests: DataFrame) -> int:
    """Delete the archived lines of every `user_id` in `requests` and return the number deleted.

    Parsed events are matched on `user_id`. A malformed line matches if it contains the ID between
    quotes, or between a quote and the start or end of the line. IDs must match exactly, and null or
    empty IDs are ignored. All other lines are left unchanged, so the operation is idempotent.
    """
    requested_ids = materialize(
        requests.select("user_id").filter("user_id != ''").distinct()
    )

    def find_matching_lines(lines: DataFrame) -> DataFrame:
        tokens = array_distinct(split("line", "['\"]"))
        candidate_id = explode(
            when(col("readable"), array("user_id")).otherwise(tokens)
        )
        candidates = parse_lines(lines, ["user_id"]).select(
            *lines.columns, candidate_id.alias("user_id")
        )
        return candidates.join(requested_ids, "user_id", "left_semi").drop("user_id")

    erased_count = archive.erase(find_matching_lines)
    log.info("erased %d lines from %s", erased_count, archive.root)
    return erased_count
