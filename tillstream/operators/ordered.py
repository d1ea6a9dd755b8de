"""Skew-tolerant running aggregates over ordered groups of any size.

A window function sorts each group in a single task, which causes stragglers on hot keys (a
crawler's session, a best-selling product) and on any global ordering. This module range-partitions
such groups into consecutive slices. The window is evaluated per slice and combined with a one-row
summary of the preceding slices. The result is identical to that of a plain window function.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, from_json, get, lit, when

from tillstream.operators.skew import HotKeys, compute_slice_size

_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class Lookback:
    """SQL templates for an aggregate over the preceding rows of a group."""

    value: str
    # The aggregate over an ordered window frame, and over the unordered rows of a slice.
    in_frame: str
    in_slice: str
    # Merges the result from the current slice, {near}, with that of the preceding slices, {far}.
    combined: str


def last_before(value: str) -> Lookback:
    """Build a lookback for the last non-null value in the preceding rows."""
    in_slice = "max_by({0}, _position) FILTER (WHERE {0} IS NOT NULL)"
    return Lookback(
        f"({value})", "last({0}, true)", in_slice, "coalesce({near}, {far})"
    )


def max_before(value: str) -> Lookback:
    """Build a lookback for the maximum value in the preceding rows."""
    return Lookback(value, "max({0})", "max({0})", "greatest({near}, {far})")


def min_before(value: str) -> Lookback:
    """Build a lookback for the minimum value in the preceding rows."""
    return Lookback(value, "min({0})", "min({0})", "least({near}, {far})")


def sum_before(value: str) -> Lookback:
    """Build a lookback for the sum of the preceding rows; null if none has a value."""
    return Lookback(
        value, "sum({0})", "sum({0})", "coalesce({near} + {far}, {near}, {far})"
    )


def with_lookbacks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **lookbacks: Lookback
) -> DataFrame:
    """Add a column per named lookback, aggregating the preceding rows with the same `keys`.

    `order` holds SQL expressions to sort by, ascending. These and the keys must be non-null.
    `rows` is read several times, so it should be a plain scan or materialized.
    """
    hot_keys = HotKeys.find(rows, keys) if keys else None
    if keys and not hot_keys:
        window_exprs = [
            f"{_preceding_window_sql(lookback, lookback.value, keys, order)} AS {name}"
            for name, lookback in lookbacks.items()
        ]
        return rows.selectExpr("*", *window_exprs)

    is_sliced = hot_keys.holds_row() if hot_keys else lit(True)
    rows_per_slice = (
        hot_keys.rows_per_slice
        if hot_keys
        else compute_slice_size(rows.sparkSession, rows.count())
    )
    keyed_rows = rows.withColumn("_position", _build_sort_key(rows, keys, order))
    bounds = _RangeBounds.choose(keyed_rows.filter(is_sliced), rows_per_slice)
    slice_keys = [*keys, "_slice"]
    slice_aggs = []
    prefix_exprs = []
    local_exprs = []
    result_exprs = []
    for name, lookback in lookbacks.items():
        slice_aggs.append(
            F.expr(f"{lookback.in_slice.format(lookback.value)} AS {name}")
        )
        prefix_exprs.append(
            f"{_preceding_window_sql(lookback, name, keys, ['_slice'])} AS _far_{name}"
        )
        local_exprs.append(
            f"{_preceding_window_sql(lookback, lookback.value, slice_keys, order)} AS {name}"
        )
        result_exprs.append(
            f"{lookback.combined.format(near=name, far=f'_far_{name}')} AS {name}"
        )
    # One row per slice, and MAX_SLICES caps the boundaries: small enough to sort and broadcast.
    slice_prefixes = (
        bounds.with_slice(keyed_rows.filter(is_sliced), lit(True))
        .groupBy(*slice_keys)
        .agg(*slice_aggs)
        .selectExpr(*slice_keys, *prefix_exprs)
    )
    return (
        bounds.with_slice(keyed_rows, is_sliced)
        .selectExpr(*rows.columns, "_slice", *local_exprs)
        .join(broadcast(slice_prefixes), slice_keys, "left")
        .selectExpr(*rows.columns, *result_exprs)
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a 1-based BIGINT row number within each group. See `with_lookbacks` for the arguments."""
    with_preceding_count = with_lookbacks(rows, keys, order, **{name: sum_before("1")})
    return with_preceding_count.withColumn(name, F.expr(f"coalesce({name}, 0) + 1"))


def _preceding_window_sql(
    lookback: Lookback, value: str, keys: Sequence[str], order: Sequence[str]
) -> str:
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"{lookback.in_frame.format(value)} OVER ({partition} ORDER BY {', '.join(order)} {frame})"


def _build_sort_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Column:
    """Build a struct of numbers and strings that sorts by group, then `order`, in Spark and Python."""
    fields = [f"xxhash64({', '.join(keys)})"] if keys else []
    for expr, (_, dtype) in zip(order, rows.selectExpr(*order).dtypes):
        fields.append(f"unix_micros({expr})" if dtype == "timestamp" else expr)
    return F.expr(
        f"struct({', '.join(f'{expr} AS p{i}' for i, expr in enumerate(fields))})"
    )


@dataclass(frozen=True)
class _RangeBounds:
    """The ascending sort keys at which new slices begin.

    They are constant in the query plan, so a recomputed task assigns every row to the same slice.
    """

    positions: Column
    count: int

    @classmethod
    def choose(cls, keyed_rows: DataFrame, rows_per_slice: float) -> Self:
        """Choose evenly spaced boundaries by sampling a fixed number of rows per slice."""
        sample_fraction = _SAMPLES_PER_SLICE / max(rows_per_slice, _SAMPLES_PER_SLICE)
        sort_keys = keyed_rows.select("_position.*")
        sample = sorted(sort_keys.sample(sample_fraction, seed=2).collect())
        bounds = [
            row.asDict() for row in sample[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
        ]
        array_type = f"ARRAY<STRUCT<{sort_keys.schema.toDDL()}>>"
        # Use a scalar subquery: a literal would print every boundary in each plan description.
        bounds_df = keyed_rows.sparkSession.createDataFrame(
            pa.table({"cuts": [json.dumps(bounds)]})
        )
        return cls(
            bounds_df.select(from_json("cuts", array_type)).scalar(), len(bounds)
        )

    def with_slice(self, keyed_rows: DataFrame, is_sliced: Column) -> DataFrame:
        """Add `_slice`: the number of boundaries at or before the row, or -1 if not `is_sliced`.

        Uses a binary search with one projection per step, since projections support code
        generation and lambda functions do not.
        """
        rows = keyed_rows.withColumn("_slice", when(is_sliced, 0).otherwise(-1))
        slice_index = col("_slice")
        for stride in (2**power for power in reversed(range(self.count.bit_length()))):
            next_bound = get(self.positions, slice_index + (stride - 1))
            should_advance = (slice_index >= 0) & (next_bound <= col("_position"))
            rows = rows.withColumn(
                "_slice", slice_index + when(should_advance, stride).otherwise(0)
            )
        # `explode` stops the optimizer from inlining all steps into one huge expression.
        return rows.selectExpr(*keyed_rows.columns, "explode(array(_slice)) AS _slice")
