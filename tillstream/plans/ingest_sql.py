"""DuckDB reference queries for `tillstream.plans.ingest`."""

from tillstream.plans.common_sql import (
    FINISHED_FILE_LINES,
    LIVE_LINES,
    UPLOADED_LINES,
    decode_lines,
    parse_timestamp,
)

LINES_IN_BOTH_SINKS = f"""
    SELECT 'archive' AS sink, archive_date AS ingest_date, archive_hour AS ingest_hour, line
    FROM ({LIVE_LINES})
    UNION ALL SELECT 'handoff', NULL, NULL, line FROM event_log"""

LINES_FROM_START_TIME = """
    SELECT line_id, ingest_time, line FROM event_log
    WHERE ingest_time >= TIMESTAMPTZ '2025-04-04 15:00:00+00'"""

LINES_OF_FINISHED_FILES = FINISHED_FILE_LINES

LINES_OF_LATEST_UPLOADS = UPLOADED_LINES

LINES_OF_ONE_DAY = f"""
    SELECT origin, archive_hour, line
    FROM (SELECT 'live' AS origin, * FROM ({LIVE_LINES})
          UNION ALL BY NAME SELECT 'backfill' AS origin, * FROM ({UPLOADED_LINES}))
    WHERE archive_date = '2025-04-04'"""

_ARCHIVED_LINES = f"""
    SELECT ingest_time, line FROM event_log
    UNION ALL SELECT (archive_date || ' ' || archive_hour || ':00:00+00')::TIMESTAMPTZ, line
    FROM ({UPLOADED_LINES})"""

ARCHIVED_EVENTS = f"""
    SELECT * REPLACE ({parse_timestamp("event_time")} AS event_time) FROM ({decode_lines(_ARCHIVED_LINES)})"""

# Invariants that compaction must preserve. File counts can vary, so they are excluded.
HOURLY_ARCHIVE_SUMMARY = f"""
    SELECT archive_date AS ingest_date, archive_hour AS ingest_hour, count(*) AS lines,
        count(DISTINCT line) AS distinct_lines, sum(strlen(line))::BIGINT AS line_bytes
    FROM ({LIVE_LINES}) GROUP BY ALL"""
