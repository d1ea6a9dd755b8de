"""Alerts in key-value store format: four independently written string cells per row key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, expr, lit, pmod, struct, when

from tillstream.functions.clock import format_iso_seconds, parse_utc_timestamp
from tillstream.functions.numbers import parse_unsigned_bigint
from tillstream.operators.trends import DEFAULT_TRENDS, TrendSettings

# Maps each alert field to its column name in the store.
CELL_COLUMNS = {
    "product_id": "info:product_id",
    "count": "info:count",
    "window_start": "info:window_start",
    "window_end": "info:window_end",
}


def to_cells(alerts: DataFrame) -> DataFrame:
    """Unpivot alerts into one (`row_key`, `column_name`, `value`) row per non-null field."""
    string_exprs = {
        "product_id": col("product_id"),
        "count": col("count").cast("string"),
        "window_start": format_iso_seconds("window_start"),
        "window_end": format_iso_seconds("window_end"),
    }
    wide_df = alerts.select(
        "row_key",
        *(string_exprs[field].alias(column) for field, column in CELL_COLUMNS.items()),
    )
    return wide_df.unpivot("row_key", None, "column_name", "value").filter(
        "value IS NOT NULL"
    )


def get_latest_cells(puts: DataFrame) -> DataFrame:
    """Return the `cell_value` and `written_at` of the latest write to each cell."""
    return (
        puts.groupBy("row_key", "column_name")
        .agg(F.max(struct("written_at", "put_id", "cell_value")).alias("put"))
        .select("row_key", "column_name", "put.cell_value", "put.written_at")
    )


def get_cells_for_first_keys(puts: DataFrame, keys: int = 10) -> DataFrame:
    """Return the latest cells for the first `keys` row keys, in byte order.

    The minimum keys of different hash buckets are distinct, so they give an upper bound on the
    requested keys. That filter is pushed down to the scan, so only a few keys are shuffled.
    """
    bucket = pmod(F.hash("row_key"), lit(8 * keys))
    min_keys = (
        puts.groupBy(bucket)
        .agg(F.min("row_key").alias("key"))
        .orderBy("key")
        .take(keys)
    )
    if len(min_keys) == keys:
        puts = puts.filter(col("row_key") <= min_keys[-1].key)
    first_keys = puts.select("row_key").distinct().orderBy("row_key").limit(keys)
    cells = get_latest_cells(puts.join(first_keys, "row_key", "left_semi"))
    return cells.orderBy("row_key", "column_name")


def to_alerts(puts: DataFrame) -> DataFrame:
    """Pivot cells into one typed alert per row key; missing or malformed cells become null."""
    return _pivot_cells(puts).withColumns(
        {
            "count": parse_unsigned_bigint("count"),
            "window_start": _parse_whole_second_timestamp("window_start"),
            "window_end": _parse_whole_second_timestamp("window_end"),
        }
    )


def find_incomplete_alerts(
    puts: DataFrame, settings: TrendSettings = DEFAULT_TRENDS
) -> DataFrame:
    """Return alerts that lack at least one cell, with the `missing` column names.

    The product and window are parsed from the row key. The count is read from its cell and is
    never inferred.
    """
    missing_sql = ", ".join(
        f"if({field} IS NULL, '{column}', NULL)"
        for field, column in CELL_COLUMNS.items()
    )
    key_suffix_sql = (
        "if(contains(row_key, '-'), substring_index(row_key, '-', -1), NULL)"
    )
    return (
        _pivot_cells(puts)
        .selectExpr(
            "row_key",
            "count",
            f"array_compact(array({missing_sql})) AS missing",
            f"{key_suffix_sql} AS suffix",
        )
        .filter("size(missing) > 0")
        .withColumns(
            {
                "count": parse_unsigned_bigint("count"),
                "end_ms": parse_unsigned_bigint("suffix", at_most=14),
            }
        )
        .selectExpr(
            "row_key",
            "missing",
            "nvl2(end_ms, left(row_key, length(row_key) - length(suffix) - 1), NULL) AS product_id",
            "count",
            f"timestamp_millis(end_ms - {settings.window_seconds} * 1000) AS window_start",
            "timestamp_millis(end_ms) AS window_end",
        )
    )


def build_repair_puts(incomplete_alerts: DataFrame) -> DataFrame:
    """Build puts that backfill the missing product and window cells from `find_incomplete_alerts`."""
    missing_fields = {
        field: when(array_contains("missing", column), col(field))
        for field, column in CELL_COLUMNS.items()
    }
    return to_cells(incomplete_alerts.withColumns(missing_fields)).selectExpr(
        "xxhash64(row_key, column_name) AS put_id",
        "current_timestamp() AS written_at",
        "row_key",
        "column_name",
        "value AS cell_value",
    )


def _pivot_cells(puts: DataFrame) -> DataFrame:
    """Return one row per row key with the latest string value of each of the four cells."""
    latest_put_sql = (
        "max(struct(written_at, put_id, cell_value)) FILTER (WHERE column_name = '{}')"
    )
    return puts.groupBy("row_key").agg(
        *(
            expr(f"({latest_put_sql.format(column)}).cell_value AS {field}")
            for field, column in CELL_COLUMNS.items()
        )
    )


def _parse_whole_second_timestamp(column: str) -> Column:
    return when(expr(f"NOT contains({column}, '.')"), parse_utc_timestamp(column))
