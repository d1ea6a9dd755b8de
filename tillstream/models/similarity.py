"""Item-to-item product similarity, based only on session co-occurrence."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, row_number, xxhash64

from tillstream.functions.measures import IS_SHOPPING
from tillstream.models.neighbours import find_nearest_neighbours
from tillstream.operators.skew import HotKeys, salted_join
from tillstream.scratch import materialize, materialize_with_metrics

_EMBEDDING_COLUMNS = [f"x{dim}" for dim in range(32)]
_NUM_ITERATIONS = 3
# Two standard deviations of the cosine between random vectors; lower values are treated as noise.
_COSINE_NOISE_THRESHOLD = 2 / math.sqrt(len(_EMBEDDING_COLUMNS))


def find_similar_products(
    events: DataFrame, limit: int = 5, min_sessions: int = 5
) -> DataFrame:
    """Return each product's top `limit` matches, among products in at least `min_sessions` sessions.

    `similarity` is the cosine of two `product_vectors`, or 0 if it is within the noise threshold.
    Short lists are padded with the most popular products at similarity 0. The search is
    approximate, and is tuned to reach 99% recall on a sample of products.
    """
    interactions = materialize(
        events.filter(IS_SHOPPING)
        .select("session_id", "product_id")
        .dropna()
        .distinct()
    )
    eligible_products = materialize(
        interactions.groupBy("product_id")
        .agg(count("*").alias("sessions"))
        .filter(col("sessions") >= min_sessions)
    )
    eligible_interactions = salted_join(
        interactions, eligible_products, ["product_id"], "left_semi"
    )
    neighbours = _find_product_neighbours(
        product_vectors(materialize(eligible_interactions)), limit
    )
    top_products = eligible_products.orderBy(desc("sessions"), "product_id").take(
        limit + 1
    )
    fallback_pairs = eligible_products.select(
        "product_id",
        explode(lit([row.product_id for row in top_products]).cast("array<string>")),
        lit(0.0),
    )
    rank_window = Window.partitionBy("product_id").orderBy(
        desc("similarity"), "similar_product_id"
    )
    return (
        neighbours.union(fallback_pairs)
        .filter("product_id != similar_product_id")
        .groupBy("product_id", "similar_product_id")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= limit)
        .select("product_id", "position", "similar_product_id", "similarity")
    )


def product_vectors(interactions: DataFrame) -> DataFrame:
    """Compute a unit-length embedding per product from distinct (`session_id`, `product_id`) rows.

    Embeddings are initialised pseudo-randomly. Each iteration averages product vectors per session,
    then session vectors per product. This is a random projection of short random walks on the
    session-product graph, and runs in time linear in the row count regardless of session length.
    """
    hot_products = HotKeys.find(interactions, ["product_id"])
    hot_sessions = HotKeys.find(interactions, ["session_id"])
    mean_exprs = [F.expr(f"avg({dim}) AS {dim}") for dim in _EMBEDDING_COLUMNS]
    edge_vectors = interactions.withColumn("lot", xxhash64("product_id")).selectExpr(
        "session_id",
        *(
            f"getbit(lot, {bit}) - 0.5D AS {dim}"
            for bit, dim in enumerate(_EMBEDDING_COLUMNS)
        ),
    )
    for _ in range(_NUM_ITERATIONS):
        session_vectors = edge_vectors.groupBy("session_id").agg(*mean_exprs)
        by_product = hot_sessions.join(interactions, session_vectors).groupBy(
            "product_id"
        )
        vectors, centroid = materialize_with_metrics(
            _normalise_vectors(
                by_product.agg(count("*").alias("sessions"), *mean_exprs),
                _EMBEDDING_COLUMNS,
            ),
            *(
                F.expr(f"sum(sessions * {dim}) / sum(sessions) AS {dim}")
                for dim in _EMBEDDING_COLUMNS
            ),
        )
        # Subtract the centroid to remove popularity bias: all walks drift toward the best sellers.
        vectors = _normalise_vectors(
            vectors,
            [f"({dim} - ({centroid[dim] or 0}D))" for dim in _EMBEDDING_COLUMNS],
        )
        edge_vectors = hot_products.join(interactions, vectors)
    return vectors.drop("sessions")


def with_same_category(similar_products: DataFrame, price_list: DataFrame) -> DataFrame:
    """Add a `same_category` flag from the price list; null if either category is unknown."""
    categories = price_list.filter("category != ''").select("product_id", "category")
    with_category = materialize(similar_products.join(categories, "product_id", "left"))
    other_categories = categories.toDF("similar_product_id", "other_category")
    return salted_join(
        with_category, other_categories, ["similar_product_id"], "left"
    ).selectExpr(
        *similar_products.columns, "category = other_category AS same_category"
    )


def _normalise_vectors(products: DataFrame, components: list[str]) -> DataFrame:
    l2_norm = F.expr(f"sqrt({' + '.join(f'{expr} * {expr}' for expr in components)})")
    return products.withColumn("length", l2_norm).selectExpr(
        "product_id",
        "sessions",
        *(
            f"{expr} / greatest(length, 1e-9) AS {dim}"
            for expr, dim in zip(components, _EMBEDDING_COLUMNS)
        ),
    )


def _find_product_neighbours(vectors: DataFrame, limit: int) -> DataFrame:
    embeddings = vectors.selectExpr(
        "product_id AS id", f"array({', '.join(_EMBEDDING_COLUMNS)}) AS vector"
    )
    pairs = find_nearest_neighbours(embeddings, limit, _COSINE_NOISE_THRESHOLD)
    return pairs.toDF("product_id", "similar_product_id", "similarity")
