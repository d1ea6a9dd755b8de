"""Test that running aggregates and joins match reference results however their groups are split."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import time_at, collect_row_multiset, make_df, collect_rows
from tillstream.operators.ordered import (
    last_before,
    with_lookbacks,
    max_before,
    with_row_number,
    sum_before,
)
from tillstream.operators.skew import HotKeys, explode_range, salted_join
from tillstream.session import SHUFFLE_PARTITIONS, overriding

SCHEMA = "key STRING, time TIMESTAMP, name STRING, value BIGINT"


@pytest.fixture
def skewed_rows():
    """Return rows where half share a key, most share a timestamp, and values have long null runs."""
    rng = random.Random(3)
    return [
        (
            "hot" if i % 2 else f"key{rng.randrange(150)}",
            time_at(rng.choice([0, 0, 0, rng.randrange(50)])),
            f"{rng.choice(['a', 'Ｘ', '🎁', chr(34)])}{i}",
            rng.randrange(-9, 99) if rng.random() < 0.05 else None,
        )
        for i in range(3000)
    ]


def brute_force_lookbacks(rows, grouped):
    preceding_by_key, expected = {}, Counter()
    for key, time, name, value in sorted(rows, key=lambda row: row[1:3]):
        values = preceding_by_key.setdefault(key if grouped else None, [])
        lookbacks = (values[-1], max(values), sum(values)) if values else (None,) * 3
        expected[(key, time, name, value, *lookbacks)] += 1
        if value is not None:
            values.append(value)
    return expected


def compute_all_lookbacks(df, keys):
    return with_lookbacks(
        df,
        keys,
        ["time", "name"],
        latest=last_before("value"),
        greatest=max_before("value"),
        total=sum_before("value"),
    )


def max_partition_fraction(df):
    partition_sizes = collect_rows(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes)[0] / sum(size for (size,) in partition_sizes)


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "whole table"])
def test_sliced_lookbacks_match_brute_force(spark, skewed_rows, keys):
    result_df = compute_all_lookbacks(make_df(spark, SCHEMA, skewed_rows), keys)
    assert collect_row_multiset(result_df) == brute_force_lookbacks(
        skewed_rows, grouped=bool(keys)
    )


@pytest.mark.usefixtures("small_keys_are_hot")
def test_lookbacks_plan_and_compile_with_thousands_of_slices(spark, skewed_rows):
    with overriding(spark, {SHUFFLE_PARTITIONS: "2048"}):
        result_df = compute_all_lookbacks(make_df(spark, SCHEMA, skewed_rows), [])
        assert collect_row_multiset(result_df) == brute_force_lookbacks(
            skewed_rows, grouped=False
        )


def test_unsliced_lookbacks_match_brute_force(spark, skewed_rows):
    result_df = compute_all_lookbacks(make_df(spark, SCHEMA, skewed_rows), ["key"])
    assert collect_row_multiset(result_df) == brute_force_lookbacks(
        skewed_rows, grouped=True
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "whole table"])
def test_row_number_handles_empty_input(spark, keys):
    assert (
        collect_rows(with_row_number(make_df(spark, SCHEMA, []), keys, ["time"])) == []
    )


@pytest.mark.usefixtures("small_keys_are_hot")
def test_detects_only_the_hot_key(spark, skewed_rows):
    df = make_df(spark, SCHEMA, skewed_rows)
    assert set(
        collect_rows(df.filter(HotKeys.find(df, ["key"]).holds_row()), "key")
    ) == {("hot",)}


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed_rows, how):
    null_key_rows = [(None, time_at(0), str(i), 1) for i in range(1000)]
    df = make_df(spark, SCHEMA, skewed_rows + null_key_rows)
    lookup_df = make_df(
        spark, "key STRING, tag INT", [("hot", 1), ("hot", 2), ("key7", 3), (None, 4)]
    )
    assert collect_row_multiset(
        salted_join(df, lookup_df, ["key"], how)
    ) == collect_row_multiset(df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("small_keys_are_hot", "plain_shuffles")
def test_hot_key_is_spread_across_partitions(spark, skewed_rows):
    df = make_df(spark, SCHEMA, skewed_rows)
    counts_df = df.groupBy("key").count().withColumnRenamed("count", "rows")
    assert max_partition_fraction(df.join(counts_df, "key")) >= 0.5
    assert max_partition_fraction(salted_join(df, counts_df, ["key"])) < 0.25
    numbered_df = with_row_number(df, ["key"], ["time", "name"]).filter("position > 0")
    assert max_partition_fraction(numbered_df) < 0.25


def test_explode_range_emits_each_number_once_across_partitions(spark):
    upper_bounds = [-1, 0, 1, 10, 11, 5000]
    exploded_df = explode_range(
        make_df(spark, "last INT", zip(upper_bounds)), "last", "number", per_task=10
    )
    assert sorted(collect_rows(exploded_df)) == [
        (bound, n) for bound in upper_bounds for n in range(1, bound + 1)
    ]
    assert max_partition_fraction(exploded_df) < 0.25
