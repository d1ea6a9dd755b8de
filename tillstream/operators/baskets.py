"""Market basket analysis: co-purchased product pairs and frequent cart itemsets."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_distinct, expr, struct

from tillstream.functions.measures import IS_CART, IS_PURCHASE
from tillstream.operators.skew import HotKeys, salted_join
from tillstream.scratch import materialize

# Pair generation is split across tasks for orders with more products than this.
_PRODUCTS_PER_CHUNK = 256


def find_co_purchased_pairs(events: DataFrame) -> DataFrame:
    """Return ordered product pairs that share at least two orders, with confidence and lift.

    Most pairs in a very large order occur only once, so prefix filtering avoids generating them.
    Two products with two orders in common must share one that is the largest order of neither.
    Each product is therefore excluded from its largest order before pairs are counted. This
    misses at most one shared order per pair, which a single lookup recovers.
    """
    order_items = _get_order_items(events)
    product_stats = materialize(
        order_items.groupBy("product_id")
        .agg(
            count("*").alias("orders"),
            F.max(struct("size", "order_id")).alias("largest"),
        )
        .filter("orders >= 2")
    )
    eligible_items = salted_join(
        order_items.filter("size >= 2"), product_stats, ["product_id"]
    )
    candidates = pair_counts = materialize(
        _count_pairs(eligible_items.filter("order_id != largest.order_id"))
    )
    for side in "ab":
        side_stats = product_stats.toDF(side, f"orders_{side}", f"largest_{side}")
        candidates = HotKeys.find(pair_counts, [side]).join(candidates, side_stats)
    # Only the smaller of the two largest orders can be missed; check it for the other product.
    pairs = (
        candidates.selectExpr(
            "*",
            "least(largest_a, largest_b).order_id AS order_id",
            "if(largest_a < largest_b, b, a) AS product_id",
        )
        .join(order_items, ["order_id", "product_id"], "left")
        .withColumn("shared_orders", expr("count + nvl2(size, 1, 0)"))
        .filter("shared_orders >= 2")
    )
    return (
        pairs.selectExpr(
            """stack(2, a, b, orders_a, orders_b, b, a, orders_b, orders_a)
               AS (product_id, other_product_id, orders, other_orders)""",
            "shared_orders",
        )
        .withColumn(
            "all_orders", order_items.select(count_distinct("order_id")).scalar()
        )
        .selectExpr(
            "product_id",
            "other_product_id",
            "shared_orders",
            "shared_orders / orders AS confidence",
            "shared_orders / orders / (other_orders / all_orders) AS lift",
        )
    )


def _get_order_items(events: DataFrame) -> DataFrame:
    """Return distinct (`order_id`, `product_id`) rows, each with the `size` of its order."""
    purchases = events.filter(IS_PURCHASE).select("order_id", "product_id").dropna()
    order_items = purchases.distinct()
    order_sizes = order_items.groupBy("order_id").agg(count("*").alias("size"))
    return materialize(
        HotKeys.find(purchases, ["order_id"]).join(order_items, order_sizes)
    )


def _count_pairs(order_items: DataFrame) -> DataFrame:
    """Return the `count` of orders containing both products `a` and `b`, for a < b."""
    num_chunks_sql = f"int(ceil(size / {_PRODUCTS_PER_CHUNK}))"
    all_chunks_sql = f"explode(sequence(0, {num_chunks_sql} - 1)) AS chunk"
    hashed_chunk_sql = f"pmod(hash(product_id), {num_chunks_sql}) AS chunk"
    left = order_items.selectExpr("order_id", "product_id AS a", all_chunks_sql)
    right = order_items.selectExpr("order_id", "product_id AS b", hashed_chunk_sql)
    # Force a sort-merge join: a broadcast would generate an order's pairs in the task that read it.
    pairs = left.join(right.hint("merge"), ["order_id", "chunk"])
    return pairs.filter("a < b").groupBy("a", "b").count()


def find_frequent_itemsets(
    events: DataFrame, min_baskets: int = 3, one_in: int = 1000
) -> DataFrame:
    """Return itemsets carted in at least `min_baskets` sessions, with support >= 1 / `one_in`."""
    cart_items = materialize(
        events.filter(IS_CART).select("session_id", "product_id").dropna().distinct()
    )
    num_sessions = cart_items.select("session_id").distinct().count()
    min_count = max(min_baskets, math.ceil(num_sessions / one_in))
    # Infrequent products cannot be in a frequent itemset. Pruning them keeps crawler baskets small.
    frequent_products = materialize(
        cart_items.groupBy("product_id").count().filter(col("count") >= min_count)
    )
    baskets = (
        salted_join(cart_items, frequent_products, ["product_id"], "left_semi")
        .groupBy("session_id")
        .agg(collect_list("product_id").alias("items"))
        .select("items")
    )
    baskets = materialize(baskets)
    # FP-growth rounds its threshold up to a whole count; subtract 0.5 to absorb float error.
    min_support = (min_count - 0.5) / max(baskets.count(), min_count)
    num_partitions = events.sparkSession.sparkContext.defaultParallelism
    model = FPGrowth(minSupport=min_support, numPartitions=num_partitions).fit(baskets)
    return model.freqItemsets.selectExpr(
        "sort_array(items) AS products",
        "size(items) AS set_size",
        "freq AS baskets",
        f"freq / {max(num_sessions, 1)} AS support",
    )
