"""Historical alert analysis: episodes, sales before and after alerts, and parameter sweeps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    unix_seconds,
    when,
    zeroifnull,
)

from tillstream.functions.clock import SECONDS_PER_DAY, epoch_period_index
from tillstream.functions.measures import (
    IS_PURCHASE,
    line_amount,
    difference,
    round_to_cents,
    total,
)
from tillstream.operators.intervals import merge_intervals
from tillstream.operators.trends import (
    DEFAULT_TRENDS,
    TrendSettings,
    trend_alerts,
    trend_counts,
)


def merge_alert_episodes(
    alerts: DataFrame, settings: TrendSettings = DEFAULT_TRENDS
) -> DataFrame:
    """Merge each product's overlapping or adjacent alerts into episodes, and find their peaks."""
    aggregations = [F.sum("alerts").alias("alerts"), F.min("peak").alias("peak")]
    intervals = alerts.select(
        "product_id",
        epoch_period_index("window_start", SECONDS_PER_DAY).alias("day"),
        col("window_start").alias("start"),
        col("window_end").alias("end"),
        lit(1).alias("alerts"),
        expr("struct(-count AS negated_count, window_end) AS peak"),
    )
    # Merge within each day first. Only episodes near a day boundary are then merged across days.
    daily_episodes = merge_intervals(intervals, ["product_id", "day"], aggregations)
    is_within_day = expr(
        f"""unix_seconds(start) >= day * {SECONDS_PER_DAY} + {settings.window_seconds}
            AND unix_seconds(end) < (day + 1) * {SECONDS_PER_DAY}"""
    )
    regrouped = daily_episodes.withColumn("day", when(is_within_day, col("day")))
    return merge_intervals(regrouped, ["product_id", "day"], aggregations).selectExpr(
        "product_id",
        "start AS episode_start",
        "end AS episode_end",
        "alerts",
        "-peak.negated_count AS peak_count",
        "peak.window_end AS peak_window_end",
    )


def sales_around_alerts(
    interactions: DataFrame,
    period_seconds: int = 600,
    settings: TrendSettings = DEFAULT_TRENDS,
) -> DataFrame:
    """Return the product's sales in the periods just before and just after each alert window.

    To avoid a range join, alerts and purchases are unioned and partitioned by product and day.
    The sales in any period are then the difference between two running totals.
    """
    alerts = trend_alerts(trend_counts(interactions, settings), settings).select(
        "product_id",
        epoch_period_index("window_end", SECONDS_PER_DAY).alias("day"),
        unix_seconds("window_end").alias("second"),
        "window_end",
    )
    # Replicate sales near midnight into the adjacent day's partition, whose alerts may need them.
    lookback_seconds = period_seconds + settings.window_seconds
    day_range_sql = f"""sequence(floor((second - {lookback_seconds}) / {SECONDS_PER_DAY}),
                                floor((second + {lookback_seconds}) / {SECONDS_PER_DAY}))"""
    sales = (
        interactions.filter(IS_PURCHASE)
        .groupBy("product_id", unix_seconds("event_time").alias("second"))
        .agg(count("*").alias("purchases"), total(line_amount()).alias("revenue"))
        .selectExpr("*", f"explode({day_range_sql}) AS day")
    )
    day_window = Window.partitionBy("product_id", "day").orderBy("second")
    periods = {
        "before": (-lookback_seconds, -settings.window_seconds),
        "after": (0, period_seconds),
    }
    purchase_cols, revenue_cols = [], []
    for name, bounds in periods.items():
        start_frame, end_frame = (
            day_window.rangeBetween(Window.unboundedPreceding, offset - 1)
            for offset in bounds
        )
        start_count, end_count = (
            zeroifnull(F.sum("purchases").over(frame))
            for frame in (start_frame, end_frame)
        )
        purchase_cols.append((end_count - start_count).alias(f"purchases_{name}"))
        period_revenue = difference(
            total("revenue", over=end_frame), total("revenue", over=start_frame)
        )
        revenue_cols.append(round_to_cents(period_revenue).alias(f"revenue_{name}"))
    return (
        alerts.unionByName(sales, allowMissingColumns=True)
        .select("product_id", "window_end", *purchase_cols, *revenue_cols)
        .filter("window_end IS NOT NULL")
    )


def sweep_alert_settings(
    interactions: DataFrame,
    window_lengths: Sequence[int],
    thresholds: Sequence[int],
    slide_seconds: int = DEFAULT_TRENDS.slide_seconds,
) -> DataFrame:
    """Count non-empty `windows`, `alerts` and alerted `products` per window length and threshold."""
    if any(length <= 0 or length % slide_seconds for length in window_lengths):
        raise ValueError("every window length must be a positive multiple of the slide")
    window_length_col = explode(lit(sorted(set(window_lengths)))).alias(
        "window_seconds"
    )
    threshold_col = explode(lit(sorted(set(thresholds)))).alias("threshold")
    slide_counts = interactions.groupBy(
        "product_id", epoch_period_index("event_time", slide_seconds).alias("slide")
    ).count()
    count_histogram = (
        _run_length_encode_windows(
            slide_counts.select("*", window_length_col), slide_seconds
        )
        .groupBy("window_seconds", "product_id", "count")
        .agg(F.sum("windows").alias("windows"))
    )
    zero_rows = interactions.sparkSession.range(1).select(
        window_length_col, lit(0).alias("windows")
    )
    return (
        count_histogram.unionByName(zero_rows, allowMissingColumns=True)
        .select("*", threshold_col)
        .groupBy("window_seconds", "threshold")
        .agg(
            F.sum("windows").alias("windows"),
            expr("sum(if(count >= threshold, windows, 0)) AS alerts"),
            expr(
                "count(DISTINCT if(count >= threshold, product_id, NULL)) AS products"
            ),
        )
    )


def _run_length_encode_windows(
    slide_counts: DataFrame, slide_seconds: int
) -> DataFrame:
    """Return runs of consecutive `windows` with the same `count`, without enumerating each window.

    A window's count changes only when a slide enters or leaves it. Those deltas are summed
    cumulatively in one-day blocks, so the cost does not grow with the window length.
    """
    block_size = max(SECONDS_PER_DAY // slide_seconds, 1)
    deltas = (
        slide_counts.selectExpr(
            "*", f"slide + window_seconds div {slide_seconds} AS gone"
        )
        .selectExpr(
            "*",
            f"explode(sequence(floor(slide / {block_size}), floor((gone - 1) / {block_size}))) AS block",
        )
        .selectExpr(
            "window_seconds",
            "product_id",
            "block",
            f"""stack(2, greatest(slide, block * {block_size}), count,
                         least(gone, (block + 1) * {block_size}), -count) AS (slide, change)""",
        )
    )
    block_window = Window.partitionBy("window_seconds", "product_id", "block").orderBy(
        "slide"
    )
    return deltas.select(
        "window_seconds",
        "product_id",
        F.sum("change").over(block_window).alias("count"),
        (lead("slide").over(block_window) - col("slide")).alias("windows"),
    ).filter("count > 0 AND windows > 0")
