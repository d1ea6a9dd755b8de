"""Schemas and readers for the shop's tables, each a file or folder at `<folder>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Event history, typed but not validated. Arrival order is ingest_time, then arrival_id.
    "shop_events": """
        arrival_id BIGINT, ingest_time TIMESTAMP, event_id STRING, event_type STRING,
        event_time TIMESTAMP, user_id STRING, session_id STRING, product_id STRING,
        category STRING, quantity BIGINT, unit_price DOUBLE, order_id STRING,
        shipping_status STRING""",
    # Raw lines with the collector's ingest timestamp.
    "event_log": "line_id BIGINT, ingest_time TIMESTAMP, line STRING",
    # Lines of uploaded history files; a later upload of a file has a higher load_id.
    "history_lines": """
        history_line_id BIGINT, load_id BIGINT, archive_date DATE, archive_hour INT,
        file_name STRING, line STRING""",
    # A snapshot of the folders in which collectors roll their files.
    "handoff_files": """
        file_id BIGINT, folder STRING, file_name STRING, modified_at TIMESTAMP,
        file_text STRING""",
    # Cell writes sent to the key-value alert store.
    "alert_puts": """
        put_id BIGINT, written_at TIMESTAMP, row_key STRING, column_name STRING,
        cell_value STRING""",
    # Product catalog, unique by product_id.
    "price_list": "product_id STRING, category STRING, list_price DOUBLE",
    # Labels marking whether sessions are automated; a later label has a higher label_id.
    "session_labels": "label_id BIGINT, session_id STRING, automated BOOLEAN, held_out BOOLEAN",
}
# A later week of events from the same shop, including bot traffic and clocks that run ahead.
SCHEMAS["promo_events"] = SCHEMAS["shop_events"]


def table_path(folder: str, table_name: str) -> str:
    """Return the storage path of a table."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    df = spark.read.schema(SCHEMAS[table_name]).parquet(table_path(folder, table_name))
    return _select_declared_columns(df, table_name)


def stream_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table as a stream whose first micro-batch contains all existing data."""
    # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", "true"
    )
    return reader.parquet(f"{folder}/{{{table_name}.parquet}}")


def _select_declared_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Select the declared columns, dropping any that Spark added through partition discovery."""
    return df.selectExpr(
        *(column.split()[0] for column in SCHEMAS[table_name].split(","))
    )
