"""Test helpers for building small inputs and comparing results."""

import json
import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa

from tillstream.sources.tables import SCHEMAS

BASE_TIME = datetime(2025, 3, 10, 12, tzinfo=UTC)
HOUR = 3600
DAY = 24 * HOUR

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def time_at(seconds):
    """Return the timestamp `seconds` after `BASE_TIME`."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts and a flat DDL schema; missing fields are null."""
    fields = [column.split() for column in schema.split(",")]
    names = [name for name, _ in fields]
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema([(n, _ARROW_TYPES[t]) for n, t in fields])
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_event(event_type="click", seconds=0, **fields):
    """Build an event with event time `time_at(seconds)`, using defaults for omitted fields."""
    defaults = {
        "event_id": "e",
        "user_id": "u",
        "session_id": "s",
        "product_id": "p",
        "category": "c",
    }
    return {
        **defaults,
        "event_type": event_type,
        "event_time": time_at(seconds),
        **fields,
    }


def events(spark, rows, first_id=0):
    """Build a `shop_events` DataFrame; ingest times are one second apart unless set on the row."""
    records = [
        {"arrival_id": arrival_id, "ingest_time": time_at(arrival_id), **row}
        for arrival_id, row in enumerate(rows, first_id)
    ]
    return make_df(spark, SCHEMAS["shop_events"], records)


def make_event_batches(spark, *batches):
    """Build one `shop_events` DataFrame per batch, with arrival IDs increasing across batches."""
    return [
        events(spark, rows, first_id=1000 * index) for index, rows in enumerate(batches)
    ]


def make_event_line(event_type="click", seconds=0, **fields):
    """Build an event with `make_event` and serialize it to the JSON wire format."""
    wire_time = (
        time_at(seconds).isoformat(timespec="milliseconds").replace("+00:00", "Z")
    )
    return json.dumps({**make_event(event_type, event_time=wire_time), **fields})


def make_log_lines_df(spark, rows):
    """Build a DataFrame of ingested log lines from (seconds, text) pairs."""
    return make_df(
        spark,
        "ingest_time TIMESTAMP, line STRING",
        [(time_at(s), text) for s, text in rows],
    )


def collect_rows(result, *columns):
    """Collect the rows of a DataFrame or Arrow table as tuples, preserving order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def collect_row_multiset(result, *columns):
    """Collect rows into a `Counter` for order-insensitive comparison."""
    return Counter(collect_rows(result, *columns))


def list_data_files(directory):
    """List files recursively, excluding the hidden and metadata files that readers skip."""
    return sorted(
        p for p in Path(directory).rglob("*") if p.is_file() and p.name[0] not in "._"
    )


def get_bytes_read(spark):
    """Return the cumulative bytes a local Spark session has read from the file system."""
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    return statistics.get("file").getLong("bytesRead")


def run_duckdb_sql(tables_dir, query):
    """Run a DuckDB query over the Parquet tables in `tables_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that columns and rows match, ignoring row order and allowing a float tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows

    def sort_rows(table):
        return sorted(
            collect_rows(table),
            key=lambda r: repr([v for v in r if type(v) is not float]),
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        for a, b in zip(actual_row, expected_row):
            is_close = type(a) is type(b) is float and math.isclose(
                a, b, rel_tol=1e-10, abs_tol=1e-12
            )
            assert is_close or (
                a == b and type(a) is type(b)
            ), f"{actual_row} != {expected_row}"


def fail_after_first_call(func):
    """Wrap a function so that its first call runs to completion, then raises `ConnectionError`."""
    calls = []

    def wrapper(*args, **kwargs):
        result = func(*args, **kwargs)
        calls.append(args)
        if len(calls) == 1:
            raise ConnectionError("simulated crash")
        return result

    return wrapper
