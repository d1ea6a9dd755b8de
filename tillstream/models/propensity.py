"""Predict a session's purchase propensity from its first three actions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, row_number, when

from tillstream.functions.clock import utc_start_of_day
from tillstream.functions.measures import IS_CART, IS_CLICK, IS_PURCHASE
from tillstream.models.classifier import fit_classifier, base_rate, smoothed_log_odds
from tillstream.operators.skew import salted_join
from tillstream.scratch import materialize

OPENING_ACTIONS = 3

_FEATURES = (
    "carts > 0",
    "carts",
    "ends_with_cart",
    "products",
    "ln(1 + least(seconds, 600))",
    # Leave-one-out target encoding of the user: exclude the session's own label to avoid leakage.
    smoothed_log_odds(
        hits="user_sales - int(sold_in_training)",
        trials="user_sessions - int(trains)",
        prior="rate",
        weight=4,
    ),
)


def score_sessions(events: DataFrame, cutoff_day: str) -> DataFrame:
    """Train on events before `cutoff_day` and predict a `score` for sessions opened from then on."""
    sessions = materialize(_extract_session_features(events, cutoff_day))
    train_df = sessions.filter("trains")
    user_stats = train_df.groupBy("user_id").agg(
        count("*").alias("user_sessions"),
        count_if("sold_in_training").alias("user_sales"),
    )
    examples = materialize(
        salted_join(sessions, user_stats, ["user_id"], "left").withColumn(
            "rate", base_rate(train_df, "sold_in_training")
        )
    )
    score = fit_classifier(examples.filter("trains"), _FEATURES, "sold_in_training")
    return examples.filter("NOT trains").select(
        "session_id", "opened_at", "purchased", score.alias("score")
    )


def _extract_session_features(events: DataFrame, cutoff_day: str) -> DataFrame:
    """Return features and labels for each session with at least `OPENING_ACTIONS` actions.

    `purchased` is the final outcome; `sold_in_training` is the outcome as of the cutoff.
    """
    actions = events.dropna(subset=["session_id", "event_time"])
    cutoff = utc_start_of_day(cutoff_day)
    # Spark applies the per-session row limit within each task, before the shuffle.
    step = row_number().over(
        Window.partitionBy("session_id").orderBy("event_time", "arrival_id")
    )
    session_features = (
        actions.filter(f"{IS_CLICK} OR {IS_CART}")
        .withColumn("step", step)
        .filter(f"step <= {OPENING_ACTIONS}")
        .groupBy("session_id")
        .agg(
            expr("count(*) AS actions"),
            expr("max(event_time) AS opened_at"),
            expr(
                "(unix_millis(max(event_time)) - unix_millis(min(event_time))) / 1e3 seconds"
            ),
            expr(f"count_if({IS_CART}) AS carts"),
            expr(f"max_by({IS_CART}, step) AS ends_with_cart"),
            expr("size(collect_set(product_id)) AS products"),
            expr("max_by(user_id, step) FILTER (WHERE user_id != '') AS user_id"),
        )
        .filter(f"actions = {OPENING_ACTIONS}")
    )
    last_purchases = (
        actions.filter(IS_PURCHASE)
        .groupBy("session_id")
        .agg(
            F.max("event_time").alias("last_sale"),
            F.max(when(col("event_time") < cutoff, col("event_time"))).alias(
                "last_known_sale"
            ),
        )
    )
    return (
        session_features.join(last_purchases, "session_id", "left")
        .withColumn("trains", col("opened_at") < cutoff)
        .selectExpr(
            "* EXCEPT (last_sale, last_known_sale)",
            "(last_sale > opened_at) IS TRUE AS purchased",
            "(last_known_sale > opened_at) IS TRUE AS sold_in_training",
        )
    )
