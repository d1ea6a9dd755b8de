import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from tests.support import make_event, events, collect_rows
from tillstream.operators.baskets import find_co_purchased_pairs, find_frequent_itemsets


def make_basket_events(spark, event_type, baskets):
    rows = [
        make_event(
            event_type,
            order_id=str(basket_id),
            session_id=str(basket_id),
            product_id=product,
        )
        for basket_id, basket in enumerate(baskets)
        for product in basket
    ]
    return events(spark, rows)


@pytest.mark.usefixtures("small_keys_are_hot")
def test_pair_counts_are_exact_for_mixed_order_sizes(spark):
    rng = random.Random(8)
    products = [f"p{i}" for i in range(1200)]
    orders = [rng.sample(products, size) for size in (700, 300, 300)]
    orders += [rng.choices(products[:60], k=rng.randint(1, 5)) for _ in range(300)]
    pair_counts = Counter(
        pair for order in orders for pair in permutations(set(order), 2)
    )
    pairs_df = find_co_purchased_pairs(make_basket_events(spark, "purchase", orders))
    actual = collect_rows(pairs_df, "product_id", "other_product_id", "shared_orders")
    assert sorted(actual) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )


def test_single_large_order_does_not_cause_pair_explosion(spark):
    large_order = [f"p{i}" for i in range(60_000)]
    pairs_df = find_co_purchased_pairs(
        make_basket_events(spark, "purchase", [large_order, ["p1", "p2"], ["p3"]])
    )
    assert sorted(collect_rows(pairs_df)) == [
        ("p1", "p2", 2, 1.0, 1.5),
        ("p2", "p1", 2, 1.0, 1.5),
    ]


def test_product_in_every_order_does_not_skew_joins(spark, join_shares):
    orders = [["m", f"{prefix}{i}"] for prefix in "az" for i in range(300)] * 2
    pairs_df = find_co_purchased_pairs(make_basket_events(spark, "purchase", orders))
    expected = {(*pair, 2) for order in orders for pair in permutations(order)}
    actual = collect_rows(pairs_df, "product_id", "other_product_id", "shared_orders")
    assert sorted(actual) == sorted(expected)
    assert max(join_shares[key] for key in ("product_id", "a", "b")) < 0.25


def test_product_in_every_cart_does_not_skew_joins(spark, join_shares):
    carts = [["m", f"p{i}"] for i in range(200)] * 3
    assert (
        find_frequent_itemsets(make_basket_events(spark, "add_to_cart", carts)).count()
        == 1 + 200 + 200
    )
    assert join_shares["product_id"] < 0.25


def test_frequent_itemsets_match_brute_force_at_min_support(spark):
    rng = random.Random(9)
    baskets = [rng.choices("abcdefg", k=rng.randint(1, 7)) for _ in range(90)]
    baskets += [[f"rare{i}"] for i in range(31)]
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 8)
        for itemset in combinations(sorted(set(basket)), size)
    )
    itemsets_df = find_frequent_itemsets(
        make_basket_events(spark, "add_to_cart", baskets), one_in=30
    )
    expected = [
        (list(itemset), len(itemset), n, n / 121)
        for itemset, n in support_counts.items()
        if n >= 5
    ]
    assert {4, 5} <= set(support_counts.values())
    assert sorted(collect_rows(itemsets_df)) == sorted(expected)
