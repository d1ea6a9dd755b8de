"""Published daily metrics, stored as an external Parquet table partitioned by day."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set

from tillstream.dates import checked_day
from tillstream.sources.files import (
    make_folder,
    matching,
    qualify_path,
    overwrite_partitions,
    touch,
)

DEFAULT_DATABASE = "ecommerce"
TABLE_NAME = "daily_product_metrics"

# The table's columns, excluding the partition column reference_date.
METRIC_COLUMNS = {
    "product_id": "STRING",
    "category": "STRING",
    "clicks": "BIGINT",
    "add_to_cart": "BIGINT",
    "purchases": "BIGINT",
    "units_sold": "BIGINT",
    "revenue": "DOUBLE",
    "conversion_rate_pct": "DOUBLE",
}

_LISTING_SCHEMA = pa.schema(
    {
        "database_name": pa.string(),
        "table_name": pa.string(),
        "position": pa.int32(),
        "column_name": pa.string(),
        "data_type": pa.string(),
        "is_partition": pa.bool_(),
    }
)


@dataclass(frozen=True)
class MetricsTable:
    """`<database>.daily_product_metrics`, with its files under the folder `warehouse`."""

    spark: SparkSession
    warehouse: str
    database: str = DEFAULT_DATABASE

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.database):
            raise ValueError(f"not a valid database name: {self.database!r}")

    @property
    def name(self) -> str:
        """The qualified table name to use in SQL."""
        return f"{self.database}.{TABLE_NAME}"

    @property
    def path(self) -> str:
        """The root folder of the table's partitions."""
        return f"{self.warehouse}/{TABLE_NAME}"

    def register(self) -> None:
        """Create the database and table if missing, recovering existing partitions on creation."""
        if self.spark.catalog.tableExists(self.name):
            self._check_location()
            return
        database_folder = self._literal(f"{self.warehouse}/{self.database}.db")
        columns = ", ".join(
            f"{name} {data_type}" for name, data_type in METRIC_COLUMNS.items()
        )
        make_folder(self.spark, self.path)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {database_folder}"
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({columns}, reference_date STRING)
                USING parquet PARTITIONED BY (reference_date) LOCATION {self._literal(self.path)}"""
        )
        if self.stored_days():
            self.recover_partitions()

    def publish(self, metrics_df: DataFrame, replacing: Iterable[str] = ()) -> None:
        """Overwrite the partitions in `metrics_df`, add them to the catalog and write `_SUCCESS`.

        Days in `replacing` are cleared even if `metrics_df` has no rows for them. All other
        partitions are left untouched.
        """
        self.register()
        written_days = self.write_partitions(metrics_df)
        if written_days:
            partition_specs = " ".join(
                _build_partition_spec(day) for day in written_days
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
            )
        empty_query = f"SELECT {', '.join('NULL' for _ in METRIC_COLUMNS)} WHERE false"
        for day in (
            set(replacing).intersection(self.stored_days()).difference(written_days)
        ):
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {_build_partition_spec(day)} {empty_query}"
            )
        self.spark.catalog.refreshTable(self.name)
        touch(self.spark, f"{self.path}/_SUCCESS")

    def write_partitions(self, metrics_df: DataFrame) -> list[str]:
        """Overwrite and return the days in `metrics_df`, without updating the catalog."""
        observation = Observation()
        rebalanced_df = (
            metrics_df.select(*METRIC_COLUMNS, "reference_date")
            .hint("rebalance", "reference_date")
            .observe(observation, collect_set("reference_date").alias("days"))
        )
        overwrite_partitions(rebalanced_df, self.path, "parquet", ["reference_date"])
        return sorted(observation.get["days"])

    def recover_partitions(self) -> None:
        """Register partition folders that are missing from the catalog, without rewriting data."""
        self.spark.catalog.recoverPartitions(self.name)

    def stored_days(self) -> list[str]:
        """Return the days that have a partition folder, whether or not they are in the catalog."""
        folders = matching(self.spark, f"{self.path}/reference_date=*")
        return [folder.rpartition("=")[2] for folder in folders]

    def read(self, day: str | None = None) -> DataFrame:
        """Read the table through the catalog, optionally filtered to one day."""
        df = self.spark.table(self.name)
        return (
            df if day is None else df.filter(f"reference_date = '{checked_day(day)}'")
        )

    def revenue_report(self, day: str) -> DataFrame:
        """Return a day's purchases, revenue and conversion per product, highest revenue first."""
        return self.spark.sql(
            """SELECT product_id, category, purchases, revenue, conversion_rate_pct, reference_date
               FROM IDENTIFIER(:table)
               WHERE reference_date = :day
               ORDER BY revenue DESC, product_id, category""",
            args={"table": self.name, "day": checked_day(day)},
        )

    def _check_location(self) -> None:
        """Raise if the table is registered at another location, as writes would not be visible."""
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        location = next(row.data_type for row in details if row.col_name == "Location")
        if qualify_path(self.spark, location) != qualify_path(self.spark, self.path):
            raise ValueError(
                f"{self.name} is registered at {location}, not at {self.path}"
            )

    def _literal(self, location: str) -> str:
        escaped = (
            qualify_path(self.spark, location).replace("\\", "\\\\").replace("'", "\\'")
        )
        return f"'{escaped}'"


def list_columns(spark: SparkSession, database_pattern: str = "*") -> DataFrame:
    """Return one row per column of each permanent table in the matching catalog databases."""
    catalog = spark.catalog
    column_records = [
        {
            "database_name": database.name,
            "table_name": table.name,
            "position": position,
            "column_name": column.name,
            "data_type": column.dataType,
            "is_partition": column.isPartition,
        }
        for database in catalog.listDatabases(database_pattern)
        for table in catalog.listTables(database.name)
        if not table.isTemporary
        for position, column in enumerate(
            catalog.listColumns(f"{database.name}.{table.name}"), 1
        )
    ]
    return spark.createDataFrame(pa.Table.from_pylist(column_records, _LISTING_SCHEMA))


def _build_partition_spec(day: str) -> str:
    return f"PARTITION (reference_date = '{checked_day(day)}')"
