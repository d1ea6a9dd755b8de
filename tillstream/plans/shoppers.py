"""Reports on shopper behavior."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import identity, journeys, shoppers
from tillstream.sources.tables import read_table


def session_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each product's ordered click-to-cart-to-purchase funnel at the session level.

    Unlike the daily conversion rate, this counts a session once per stage, and only if it completed
    the previous stages. Returns one row per clicked product.
    """
    return shoppers.session_funnel(read_table(spark, tables, "shop_events"))


def cart_abandonment(spark: SparkSession, tables: str) -> DataFrame:
    """Return abandoned cart items and their value.

    A cart event is abandoned unless the same session purchases that product at the same time or
    later. Abandoned cart events are aggregated to one row per session and product.
    """
    return shoppers.abandoned_carts(read_table(spark, tables, "shop_events"))


def purchase_click_attribution(spark: SparkSession, tables: str) -> DataFrame:
    """Attribute each purchase to the shopper's last click on that product, across sessions.

    The click may occur any time up to the purchase and may match several purchases. `wait_ms` and
    `same_session` describe the time to convert. Purchases without a click are kept, with nulls.
    """
    return shoppers.attribute_purchases(read_table(spark, tables, "shop_events"))


def cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Compute retention and buyer counts for weekly cohorts of new shoppers.

    Returns one row per `cohort_week` (the Monday of a shopper's first active week) and
    `weeks_since` offset. `retention` is the share of the cohort that was active in that week.
    """
    return shoppers.cohort_retention(read_table(spark, tables, "shop_events"))


def shopper_identity_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group guest and account ids that share sessions, so that each household is counted once.

    Groups are connected components, so links are transitive. Returns one row per user id, with the
    group's smallest id as `group_id`, and the group size.
    """
    return identity.resolve_identities(read_table(spark, tables, "shop_events"))


def product_navigation_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Score each product's centrality in shoppers' click paths.

    `score` is the PageRank over transitions between consecutively clicked products in a session,
    accurate to within 1%. Scores sum to 1, and high scores mark the main navigation hubs.
    """
    return journeys.compute_pagerank(read_table(spark, tables, "shop_events"))


def journey_purchase_probability(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the probability that a click path through each product page ends in a purchase.

    A purchase of any product counts, so a page with few direct sales can still score highly.
    Returns one row per clicked product, accurate to within 1%.
    """
    return journeys.purchase_probability(read_table(spark, tables, "shop_events"))
