"""Personalised top-N product recommendations."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    max_by,
    nullif,
    row_number,
    struct,
)

from tillstream.functions.measures import IS_SHOPPING, category_or_unknown
from tillstream.operators.ordered import with_row_number
from tillstream.operators.skew import HotKeys, explode_range, salted_join
from tillstream.scratch import materialize


@dataclass(frozen=True)
class HitCounts:
    """Number of `users` who interacted with an unseen product, and how many each method hit."""

    users: int
    model: int
    popularity: int


class CategoryAffinityModel:
    """Recommend products by the user's category affinity and popularity within the category.

    Affinity is the category distribution of the products a user has interacted with, smoothed
    toward the global distribution with a pseudo-count of `prior_products`. `score` is the
    resulting probability of the product.

    All users rank products identically within a category, and by overall popularity outside their
    own categories. Taking candidates from the top of those few rankings therefore gives the exact
    top N without scoring every user-product pair.
    """

    def __init__(
        self, events: DataFrame, limit: int = 10, prior_products: int = 6
    ) -> None:
        self._limit, self._prior = limit, prior_products
        self._seen = materialize(
            _filter_shopping_events(events)
            .groupBy("user_id", "product_id")
            .agg(F.max(nullif("category", lit(""))).alias("category"))
        )
        self._products = _rank_products(self._seen)
        self._tastes = materialize(
            salted_join(self._seen.drop("category"), self._products, ["product_id"])
            .groupBy("user_id", "category")
            .agg(count("*").alias("in_category"))
            .withColumn(
                "seen", F.sum("in_category").over(Window.partitionBy("user_id"))
            )
        )

    @cached_property
    def recommendations(self) -> DataFrame:
        """Each user's top unseen products, ranked by `position`."""
        total_interactions = self._products.select(F.sum("users")).scalar()
        category_totals = materialize(
            self._products.groupBy("category").agg(
                F.sum("users").alias("category_users")
            )
        )
        affinities = salted_join(
            self._tastes, category_totals, ["category"]
        ).withColumn("own", col("in_category") / col("category_users"))
        # The join key is skewed: nearly every user needs the same top few ranks.
        ranks = materialize(
            explode_range(affinities, f"in_category + {self._limit}", "category_rank")
        )
        ranked_products = salted_join(
            ranks, self._products, ["category", "category_rank"]
        )
        category_candidates = ranked_products.select(
            "user_id", "product_id", "seen", "users", "own"
        )
        popular_candidates = self._popular.selectExpr(
            "user_id", "product_id", "seen", "users", "0D"
        )
        raw_score = col("users") * (col("own") + self._prior / total_interactions)
        scored = (
            category_candidates.union(popular_candidates)
            .withColumn("score", raw_score / (col("seen") + self._prior))
            .groupBy("user_id", "product_id")
            .agg(F.max("score").alias("score"))
        )
        return materialize(self._best_unseen(scored))

    def hits(self, holdout_events: DataFrame) -> HitCounts:
        """Count users with a hit in later events, for the model and a popularity baseline."""
        join_keys = ["user_id", "product_id"]
        interactions = (
            _filter_shopping_events(holdout_events).select(join_keys).distinct()
        )
        unseen = materialize(interactions.join(self._seen, join_keys, "left_anti"))
        with_known_product = salted_join(
            unseen, self._products, ["product_id"], "left_semi"
        )
        ground_truth = HotKeys.find(unseen, ["user_id"]).join(
            with_known_product, self._tastes, "left_semi"
        )
        baseline = self._best_unseen(self._popular.withColumnRenamed("users", "score"))
        user_hits = (
            ground_truth.join(
                self.recommendations.selectExpr(*join_keys, "1 AS model"),
                join_keys,
                "left",
            )
            .join(baseline.selectExpr(*join_keys, "1 AS popularity"), join_keys, "left")
            .groupBy("user_id")
            .agg(F.max("model").alias("model"), F.max("popularity").alias("popularity"))
        )
        return HitCounts(
            *user_hits.selectExpr(
                "count(*)", "count(model)", "count(popularity)"
            ).first()
        )

    @cached_property
    def _popular(self) -> DataFrame:
        """The most popular products per user, enough to leave `limit` after dropping seen ones."""
        users = self._tastes.select("user_id", "seen").distinct()
        ranks = materialize(
            explode_range(users, f"seen + {self._limit}", "overall_rank")
        )
        return salted_join(ranks, self._products, ["overall_rank"])

    def _best_unseen(self, scored: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
        return (
            scored.join(self._seen, ["user_id", "product_id"], "left_anti")
            .withColumn("position", row_number().over(rank_window))
            .filter(col("position") <= self._limit)
            .select("user_id", "position", "product_id", "score")
        )


def _filter_shopping_events(events: DataFrame) -> DataFrame:
    return events.filter(
        f"{IS_SHOPPING} AND user_id IS NOT NULL AND product_id IS NOT NULL"
    )


def _rank_products(interactions: DataFrame) -> DataFrame:
    """Rank products by number of `users`, overall and within their most frequent `category`."""
    products = materialize(
        interactions.groupBy("product_id", category_or_unknown().alias("category"))
        .count()
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("users"),
            max_by("category", struct("count", "category")).alias("category"),
        )
    )
    popularity_order = ["-users", "product_id"]
    category_ranked = materialize(
        with_row_number(products, ["category"], popularity_order, "category_rank")
    )
    return materialize(
        with_row_number(category_ranked, [], popularity_order, "overall_rank")
    )
