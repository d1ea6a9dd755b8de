"""Alert store maintenance: upsert recomputed alerts and repair partially written ones."""

from pyspark.sql import DataFrame

from tillstream.operators.alert_cells import find_incomplete_alerts, build_repair_puts
from tillstream.scratch import materialize
from tillstream.sources.keyed_table import KeyedTable


def upsert_alerts(table: KeyedTable, alerts_df: DataFrame) -> DataFrame:
    """Upsert alerts and return the full table with an `action`: 'inserted', 'updated' or 'kept'."""
    existing_keys_df = table.read().selectExpr("row_key", "true AS existed")
    upserted_keys_df = table.upsert(alerts_df).selectExpr("row_key", "true AS written")
    merged_df = table.read()
    action_expr = "if(written, if(existed, 'updated', 'inserted'), 'kept')"
    return (
        merged_df.join(upserted_keys_df, "row_key", "left")
        .join(existing_keys_df, "row_key", "left")
        .selectExpr(*merged_df.columns, f"{action_expr} AS action")
    )


def repair_alert_store(puts_df: DataFrame, output_path: str) -> DataFrame:
    """Copy a log of cell writes to `output_path`, adding missing cells derived from row keys.

    Returns the partially written alerts with their `missing_cells` count.
    """
    incomplete_df = materialize(find_incomplete_alerts(puts_df))
    puts_df.unionByName(build_repair_puts(incomplete_df)).write.parquet(output_path)
    return incomplete_df.selectExpr(
        "row_key", "size(missing) AS missing_cells", "* EXCEPT (row_key, missing)"
    )
