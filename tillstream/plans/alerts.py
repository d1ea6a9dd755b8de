"""Read and maintain the alert store."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.alert_store import upsert_alerts, repair_alert_store
from tillstream.operators.alert_cells import (
    get_cells_for_first_keys,
    to_alerts,
    to_cells,
)
from tillstream.plans._stores import create_temp_system
from tillstream.plans.trends import trend_alerts
from tillstream.scratch import create_scratch_folder
from tillstream.sources.tables import read_table


def alert_table_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot the cell write log into a typed table with the latest value of each cell.

    One row per `row_key`. Last-write-wins applies per cell, so a row may combine values from
    different runs. Missing or unparseable cells are null.
    """
    return to_alerts(read_table(spark, tables, "alert_puts"))


def alert_first_keys(spark: SparkSession, tables: str, keys: int = 10) -> DataFrame:
    """Return the cells of the first `keys` alerts in row key order, like a scan with a limit.

    Useful for previewing the store. Keys sort in byte order, not by time, and partially written
    alerts appear with their existing cells.
    """
    return get_cells_for_first_keys(read_table(spark, tables, "alert_puts"), keys)


def alert_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute alerts from history and upsert them into the alert table (last write wins).

    Returns the stored table, with the `action` taken for each key: 'inserted', 'updated' or 'kept'.
    A recomputed alert overwrites the existing one even if its count is lower. No rows are deleted.
    """
    table = create_temp_system(spark).alerts
    table.upsert(alert_table_scan(spark, tables))
    return upsert_alerts(table, trend_alerts(spark, tables))


def alert_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot all historical alerts into string cells for rebuilding a key-value store.

    Four rows per alert: product, count, window start and window end.
    """
    return to_cells(trend_alerts(spark, tables))


def alert_store_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Repair alerts left partially written by a failed export, using their row keys.

    Missing product and window cells are written to a copy of the store. The count cannot be derived
    from the key, so a missing count stays null. One row per incomplete alert.
    """
    output_path = f"{create_scratch_folder(spark, 'repair')}/alert_puts"
    return repair_alert_store(read_table(spark, tables, "alert_puts"), output_path)
