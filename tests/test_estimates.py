"""Compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tests.support import collect_row_multiset, collect_rows
from tillstream.functions.measures import IS_SHOPPING
from tillstream.jobs.active_users import ActiveUserSketchStore
from tillstream.operators.trends import filter_interactions
from tillstream.plans import estimates
from tillstream.sources.tables import read_table


@pytest.fixture(
    scope="module", params=["stored", "awkward", "more users than a sketch has cells"]
)
def tables(request, spark, data_dir, awkward_tables, tmp_path_factory):
    if request.param in ("stored", "awkward"):
        return f"{data_dir}/sf0.01" if request.param == "stored" else awkward_tables
    tables_dir = tmp_path_factory.mktemp("crowd")
    read_table(spark, f"{data_dir}/sf0.1", "shop_events").selectExpr(
        "* EXCEPT (user_id)", "string(pmod(hash(arrival_id), 80000)) AS user_id"
    ).write.parquet(f"{tables_dir}/shop_events.parquet")
    return str(tables_dir)


def collect_shopping_rows(spark, tables_dir, *columns):
    shopping_df = read_table(spark, tables_dir, "shop_events").filter(IS_SHOPPING)
    return collect_rows(shopping_df.select(*columns).dropna())


def approx_count(exact, relative_to=None):
    return pytest.approx(exact, abs=max(2, 0.05 * (relative_to or exact)))


def test_product_reach(spark, tables):
    event_counts = Counter()
    shoppers = defaultdict(set)
    buyers = defaultdict(set)
    for product, user, event_type in collect_shopping_rows(
        spark, tables, "product_id", "user_id", "event_type"
    ):
        event_counts[product] += 1
        shoppers[product].add(user)
        if event_type == "purchase":
            buyers[product].add(user)
    expected = [
        (
            p,
            event_counts[p],
            approx_count(len(shoppers[p])),
            approx_count(len(buyers[p])),
        )
        for p in sorted(event_counts)
    ]
    assert (
        sorted(collect_rows(estimates.approx_product_reach(spark, tables))) == expected
    )


def test_rolling_active_users(spark, tables):
    users_by_day = defaultdict(set)
    for ingest_time, user in collect_shopping_rows(
        spark, tables, "ingest_time", "user_id"
    ):
        users_by_day[ingest_time.date()].add(user)

    def count_users(day, window_days):
        return approx_count(
            len(
                set().union(
                    *(
                        users_by_day[d]
                        for d in users_by_day
                        if 0 <= (day - d).days < window_days
                    )
                )
            )
        )

    expected = [
        (day, count_users(day, 1), count_users(day, 7), count_users(day, 999))
        for day in sorted(users_by_day)
    ]
    assert (
        sorted(collect_rows(estimates.approx_rolling_active_users(spark, tables)))
        == expected
    )


def test_sketches_merged_from_overlapping_batches_match_single_batch(
    spark, awkward_tables, tmp_path
):
    events_df = read_table(spark, awkward_tables, "shop_events")
    sketch_store = ActiveUserSketchStore(spark, str(tmp_path))
    sketch_store.add(events_df.filter("arrival_id < 6000"))
    sketch_store.add(events_df.filter("arrival_id > 4000"))
    single_batch_df = estimates.approx_rolling_active_users(spark, awkward_tables)
    assert collect_row_multiset(sketch_store.read()) == collect_row_multiset(
        single_batch_df
    )


def test_lag_quantiles(spark, tables):
    timestamps_df = (
        read_table(spark, tables, "shop_events")
        .select("ingest_time", "event_time")
        .dropna()
    )
    lags_by_day = defaultdict(list)
    for ingest_time, event_time in collect_rows(timestamps_df):
        lags_by_day[ingest_time.date()].append(
            (ingest_time - event_time) // timedelta(milliseconds=1)
        )
    actual = collect_rows(estimates.approx_lag_quantiles(spark, tables))
    for day, count, slow_count, *quantiles, max_lag in actual:
        lags = sorted(lags_by_day.pop(day))
        assert (count, slow_count, max_lag) == (
            len(lags),
            sum(lag > 5000 for lag in lags),
            lags[-1],
        )
        rank_tolerance = 0.001 * count + 1
        for level, lag in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= level * count
                <= max_rank + rank_tolerance
            )
    assert not lags_by_day


def test_heavy_hitter_products(spark, tables):
    interactions_df = filter_interactions(read_table(spark, tables, "shop_events"))
    rows = collect_rows(interactions_df, "ingest_time", "product_id")
    day_product_pairs = [(ingest_time.date(), product) for ingest_time, product in rows]
    exact_counts = Counter(day_product_pairs)
    daily_totals = Counter(day for day, _ in day_product_pairs)
    actual = collect_rows(estimates.approx_heavy_products(spark, tables))
    for day, product, estimate, total in actual:
        assert (
            total == daily_totals[day] and exact_counts[day, product] >= 0.004 * total
        )
        assert abs(estimate - exact_counts[day, product]) <= 0.001 * total
    heavy_hitters = {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * daily_totals[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in actual}


def test_category_overlap(spark, tables):
    shopping_df = read_table(spark, tables, "shop_events").filter(IS_SHOPPING)
    users_by_category = defaultdict(set)
    valid_df = shopping_df.dropna(subset=["user_id", "product_id"])
    for category, user in collect_rows(valid_df, "category", "user_id"):
        users_by_category[category or "unknown"].add(user)
    expected = []
    for a, b in combinations(sorted(users_by_category), 2):
        union_size = len(users_by_category[a] | users_by_category[b])
        intersection_size = len(users_by_category[a] & users_by_category[b])
        expected.append(
            (
                a,
                b,
                approx_count(union_size),
                approx_count(intersection_size, relative_to=union_size),
            )
        )
    assert (
        sorted(collect_rows(estimates.approx_category_overlap(spark, tables)))
        == expected
    )
