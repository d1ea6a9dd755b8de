"""Hot key detection and salting for skewed data.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
That excludes streaming queries and the most common join in this project, which joins rows to an
aggregate of their own group.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillstream.session import get_shuffle_partitions

# Session config for the minimum row count at which a key is worth splitting.
MIN_HOT_ROWS_KEY = "spark.tillstream.skew.minHotRows"
_DEFAULT_MIN_HOT_ROWS = 10_000

# Caps the hot key metadata that is collected or broadcast, regardless of input size.
MAX_SLICES = 16_384

_SLICES_PER_TASK = 8
_SAMPLES_PER_HOT_KEY = 64


def get_min_hot_rows(spark: SparkSession) -> int:
    """Return the session's value for `MIN_HOT_ROWS_KEY`, or the default if unset."""
    return int(spark.conf.get(MIN_HOT_ROWS_KEY, str(_DEFAULT_MIN_HOT_ROWS)))


def compute_slice_size(spark: SparkSession, row_count: float) -> float:
    """Return the target rows per slice, small enough for hash partitioning to balance tasks."""
    num_slices = min(_SLICES_PER_TASK * get_shuffle_partitions(spark), MAX_SLICES)
    return max(row_count / num_slices, get_min_hot_rows(spark) / _SLICES_PER_TASK)


@dataclass(frozen=True)
class HotKeys:
    """The values of `keys` that account for more than one task's share of a DataFrame's rows.

    Hot keys are estimated from a sample. Estimation errors affect performance, never correctness.

    Attributes:
        keys: The names of the key columns.
        hashes: The hash of each hot key, which has a fixed size regardless of key length.
        rows_per_slice: The result of `compute_slice_size` for the whole table.
        salts: The number of salt buckets needed to split the hottest key into slices of that size.
    """

    keys: Sequence[str]
    hashes: Sequence[int] = ()
    rows_per_slice: float = 0.0
    salts: int = 1

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Detect hot keys by sampling the key columns. Triggers one small Spark job."""
        spark = df.sparkSession
        sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / get_min_hot_rows(spark))
        # The rollup adds a grand total row with a null hash. At most one key per task can be hot.
        max_hot_keys = min(
            get_shuffle_partitions(spark), MAX_SLICES // _SLICES_PER_TASK
        )
        top_counts = (
            df.select(xxhash64(*keys).alias("hash"))
            .sample(sample_fraction, seed=1)
            .rollup("hash")
            .count()
            .orderBy(desc("count"))
            .take(max_hot_keys + 1)
        )
        key_sizes = {
            key_hash: count / sample_fraction for key_hash, count in top_counts
        }
        rows_per_slice = compute_slice_size(spark, key_sizes.pop(None, 0))
        rows_per_task = rows_per_slice * _SLICES_PER_TASK
        hashes = [
            key_hash for key_hash, size in key_sizes.items() if size >= rows_per_task
        ]
        if not hashes:
            return cls(keys)
        return cls(
            keys,
            hashes,
            rows_per_slice,
            math.ceil(max(key_sizes.values()) / rows_per_slice),
        )

    @classmethod
    def from_json(cls, json_str: str) -> Self:
        """Deserialize the output of `to_json`."""
        return cls(**json.loads(json_str))

    def to_json(self) -> str:
        """Serialize to single-line JSON, so a stream can reuse the same keys after a restart."""
        return json.dumps(asdict(self))

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def holds_row(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.hashes)
        return expr(
            f"xxhash64({', '.join(self.keys)}) IN ({hash_literals})"
            if self
            else "false"
        )

    def deal_out(self, df: DataFrame, salt_col: str = "_salt") -> DataFrame:
        """Add `salt_col`, ranging from 1 to `salts` for hot keys and set to 1 for all others.

        The salt is a hash of the row's columns, so it is deterministic across task retries. Include
        a unique ID column, or identical rows will all get the same salt.
        """
        return df.withColumn(
            salt_col, pmod(F.hash(*df.columns), self._salts_of_row()) + 1
        )

    def copy_to_all(self, df: DataFrame, salt_col: str = "_salt") -> DataFrame:
        """Replicate each row once per salt value that `deal_out` can assign to its key."""
        return df.withColumn(salt_col, explode(sequence(lit(1), self._salts_of_row())))

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join on `keys`, salting hot rows in `df` and replicating the matching `lookup` rows."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would repeat unmatched lookup rows")
        if not self:
            return df.join(lookup, list(self.keys), how)
        salted_keys = [*self.keys, "_salt"]
        return (
            self.deal_out(df)
            .join(self.copy_to_all(lookup), salted_keys, how)
            .drop("_salt")
        )

    def _salts_of_row(self) -> Column:
        return when(self.holds_row(), self.salts).otherwise(1)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed `df` with a `lookup` that has few rows per key.

    `df` is evaluated twice, so it should be a plain scan or materialized.
    """
    return HotKeys.find(df, keys).join(df, lookup, how)


def explode_range(
    df: DataFrame, end_expr: str, output_col: str, per_task: int = 1024
) -> DataFrame:
    """Replicate each row with `output_col` ranging from 1 to the SQL expression `end_expr`.

    A plain `explode` would leave all of a row's copies in one task, so the range is split into
    chunks of `per_task` values that are repartitioned first.
    """
    spark = df.sparkSession
    chunks = df.filter(f"{end_expr} >= 1").selectExpr(
        "*", f"explode(sequence(1L, {end_expr}, {per_task})) AS _first"
    )
    repartitioned = chunks.repartition(
        spark.sparkContext.defaultParallelism, *chunks.columns
    )
    sequence_sql = f"sequence(_first, least(_first + {per_task - 1}, {end_expr}))"
    return repartitioned.selectExpr(
        *df.columns, f"explode({sequence_sql}) AS {output_col}"
    )
