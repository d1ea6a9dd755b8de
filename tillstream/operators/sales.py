"""Sales reports over the event history. Days and weeks are based on ingest time, in UTC."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    min_by,
    row_number,
    struct,
    unix_date,
)

from tillstream.functions.clock import utc_date, utc_week_start
from tillstream.functions.measures import (
    IS_PURCHASE,
    line_amount,
    purchase_amount,
    category_or_unknown,
    count_where,
    difference,
    event_type_counts,
    percentage,
    round_to_cents,
    total,
)
from tillstream.operators.metrics import daily_totals, sum_totals_exprs
from tillstream.operators.ordered import with_lookbacks, sum_before
from tillstream.operators.skew import salted_join
from tillstream.scratch import materialize


def category_rollup(events: DataFrame) -> DataFrame:
    """Aggregate metrics by day and category, with subtotals for each and a grand total."""
    count_cols = ("clicks", "add_to_cart", "purchases", "units_sold")
    totals = daily_totals(
        events.filter("product_id IS NOT NULL"), utc_date("ingest_time")
    )
    return (
        totals.cube("reference_date", "category")
        .agg(
            expr(
                "elt(int(grouping_id()) + 1, 'day_category', 'day', 'category', 'total') level"
            ),
            count_distinct("product_id").alias("products"),
            *sum_totals_exprs(),
        )
        .select(
            "level",
            col("reference_date").cast("string"),
            "category",
            "products",
            *count_cols,
            round_to_cents("revenue").alias("revenue"),
            percentage("purchases", "clicks").alias("conversion_rate_pct"),
        )
    )


def category_leaders(events: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top products by revenue per week and category, with their previous-week rank."""
    weekly_revenue = materialize(
        _filter_purchases(events)
        .groupBy(
            utc_week_start("ingest_time").alias("week_start"),
            category_or_unknown().alias("category"),
            "product_id",
        )
        .agg(round_to_cents(total(line_amount())).alias("revenue"))
    )
    group_keys = ["week_start", "category"]
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("revenue"), "product_id")
    previous_week = weekly_revenue.selectExpr(
        "week_start + 7 AS week_start",
        "category",
        "product_id",
        "revenue AS earlier_revenue",
    )
    leaders = materialize(
        weekly_revenue.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= limit)
        .join(previous_week, [*group_keys, "product_id"], "left")
    )
    # The previous rank may be far outside the top N. Counting the products that outranked each of
    # the few leaders avoids ranking an entire category in one task.
    competitors = previous_week.withColumnsRenamed(
        {"product_id": "rival_id", "earlier_revenue": "rival_revenue"}
    )
    ranks_higher = """rival_revenue > earlier_revenue
               OR rival_revenue = earlier_revenue AND rival_id < product_id"""
    previous_ranks = (
        salted_join(
            competitors, leaders.filter("earlier_revenue IS NOT NULL"), group_keys
        )
        .groupBy(*group_keys, "position")
        .agg((count_where(ranks_higher) + 1).cast("int").alias("previous_position"))
    )
    return leaders.drop("earlier_revenue").join(
        previous_ranks, [*group_keys, "position"], "left"
    )


def rolling_product_metrics(events: DataFrame) -> DataFrame:
    """Compute revenue, day-over-day change and rolling 7-day metrics per product and active day."""
    daily_metrics = (
        events.filter("product_id IS NOT NULL")
        .groupBy("product_id", utc_date("ingest_time").alias("day"))
        .agg(*event_type_counts(), total(purchase_amount()).alias("revenue"))
    )
    window = Window.partitionBy("product_id").orderBy("day_number")
    window_7d = window.rangeBetween(-6, 0)
    previous_day_window = window.rangeBetween(-1, -1)
    revenue_change = difference("revenue", total("revenue", over=previous_day_window))
    return (
        daily_metrics.withColumn("day_number", unix_date("day"))
        .select(
            "product_id",
            "day",
            round_to_cents("revenue").alias("revenue"),
            round_to_cents(revenue_change).alias("revenue_change"),
            F.sum("clicks").over(window_7d).alias("clicks_7d"),
            F.sum("purchases").over(window_7d).alias("purchases_7d"),
            round_to_cents(total("revenue", over=window_7d)).alias("revenue_7d"),
        )
        .withColumn("conversion_7d_pct", percentage("purchases_7d", "clicks_7d"))
    )


def revenue_concentration(events: DataFrame) -> DataFrame:
    """Rank products with positive revenue and compute their individual and cumulative shares."""
    product_revenue = materialize(
        _filter_purchases(events)
        .groupBy("product_id")
        .agg(total(line_amount()).alias("earned"))
        .select("product_id", round_to_cents("earned").alias("revenue"), "earned.*")
        .withColumn("exact", F.round("exact", 2))
        .filter("revenue > 0")
    )
    total_revenue = product_revenue.selectExpr(
        "double(sum(exact)) + sum(huge)"
    ).scalar()
    ranked = with_lookbacks(
        product_revenue,
        keys=[],
        order=["-revenue", "product_id"],
        ahead=sum_before("1"),
        exact_ahead=sum_before("exact"),
        huge_ahead=sum_before("huge"),
    )
    running_total = (
        "double(coalesce(exact_ahead, 0) + exact) + (coalesce(huge_ahead, 0) + huge)"
    )
    return ranked.withColumn("overall", total_revenue).selectExpr(
        "product_id",
        "revenue",
        "coalesce(ahead, 0) + 1 AS position",
        "revenue / overall AS share",
        f"({running_total}) / overall AS cumulative_share",
    )


def restate_sales(events: DataFrame) -> DataFrame:
    """Compare published and restated sales per day and product.

    Restated figures deduplicate purchases and date them by event time, falling back to ingest time.
    """
    purchases = _filter_purchases(events)
    # Purchases without an event ID cannot be deduplicated, so they are keyed by arrival ID.
    deduplicated = (
        purchases.groupBy("event_id", expr("if(event_id != '', NULL, arrival_id)"))
        .agg(
            min_by(
                struct(
                    "product_id", "event_time", "ingest_time", "quantity", "unit_price"
                ),
                struct("ingest_time", "arrival_id"),
            ).alias("first")
        )
        .select("first.*")
    )

    def select_amounts(df: DataFrame, time_expr: str, view: str) -> DataFrame:
        return df.select(
            utc_date(time_expr).alias("day"), "product_id", line_amount().alias(view)
        )

    published = select_amounts(purchases, "ingest_time", "published")
    restated = select_amounts(
        deduplicated, "coalesce(event_time, ingest_time)", "restated"
    )
    views = ("published", "restated")
    return (
        published.unionByName(restated, allowMissingColumns=True)
        .groupBy("day", "product_id")
        .agg(
            *(count(view).alias(f"{view}_purchases") for view in views),
            *(round_to_cents(total(view)).alias(f"{view}_revenue") for view in views),
        )
    )


def _filter_purchases(events: DataFrame) -> DataFrame:
    return events.filter(f"{IS_PURCHASE} AND product_id IS NOT NULL")
