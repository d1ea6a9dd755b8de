"""Reports on sales, prices and baskets."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import baskets, products, sales
from tillstream.sources.tables import read_table


def category_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate metrics by day and category, with subtotals and a grand total for dashboards.

    `level` is 'day_category', 'day', 'category' or 'total'. Distinct product counts and conversion
    rates are not additive, so they are recomputed at each level.
    """
    return sales.category_rollup(read_table(spark, tables, "shop_events"))


def category_leaders(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top three products by revenue per category and week, with their previous rank.

    Weeks start on Monday. `previous_position` may be outside the top three, and is null if the
    product had no sales in that category the week before.
    """
    return sales.category_leaders(read_table(spark, tables, "shop_events"))


def rolling_product_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute rolling seven-day sales and conversion per product, and day-over-day revenue change.

    Returns one row per product and day with at least one event. Days without events count as zero,
    so the window always spans seven calendar days.
    """
    return sales.rolling_product_metrics(read_table(spark, tables, "shop_events"))


def revenue_concentration(spark: SparkSession, tables: str) -> DataFrame:
    """Rank products by revenue and compute their cumulative share, for Pareto analysis.

    Returns one row per product with positive revenue over the full history, ranked highest first.
    """
    return sales.revenue_concentration(read_table(spark, tables, "shop_events"))


def metrics_restatement(spark: SparkSession, tables: str) -> DataFrame:
    """Compare published sales with sales that are deduplicated and dated by event time.

    Returns one row per day and product, with the published figures (including duplicates, by ingest
    date) and the restated figures (first arrival of each event id, by event date).
    """
    return sales.restate_sales(read_table(spark, tables, "shop_events"))


def price_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build each product's price history (SCD Type 2) from cart and purchase events.

    A period runs from the first event at a price until the next price change; the current period
    has a null `valid_to`. Returning to an earlier price starts a new `version`.
    """
    return products.price_periods(read_table(spark, tables, "shop_events"))


def price_list_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit sales against the price list for unlisted products, category mismatches and discounts.

    Returns one row per sold or listed product. `discount` is the total discount on the `below_list`
    purchases. Unlisted products have nothing to compare against and report only their purchases.
    """
    return products.audit_price_list(
        read_table(spark, tables, "shop_events"),
        read_table(spark, tables, "price_list"),
    )


def products_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """Find co-purchased product pairs, with confidence and lift, for cross-selling.

    A pair must share at least two orders and appears in both directions. `confidence` is the share
    of the first product's orders that contain the second; `lift` is confidence divided by the
    second product's share of all orders.
    """
    return baskets.find_co_purchased_pairs(read_table(spark, tables, "shop_events"))


def frequent_product_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Find frequent itemsets in shopping carts, as candidates for product bundles.

    A basket is all products added to the cart in one session. Returns one row per itemset, of any
    size, found in at least three baskets and 0.1% of all baskets; `support` is that fraction.
    """
    return baskets.find_frequent_itemsets(read_table(spark, tables, "shop_events"))
