"""Bot detection: identify sessions generated by crawlers or scripts.

The model is bootstrapped from heuristic labels: a session with a purchase is human, and an ID with
a high click volume and almost no cart activity is a bot. From these, or from labelled sessions, it
learns the mean and variance of each class's pauses between actions. Sessions are then scored on
all of their pauses, which also detects scripts that rotate their ID after a few clicks.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit, ln, max_by, when

from tillstream.functions.measures import IS_CLICK, IS_PURCHASE, IS_SHOPPING
from tillstream.operators.ordered import with_lookbacks, max_before
from tillstream.operators.skew import salted_join
from tillstream.scratch import materialize, materialize_with_metrics

# Floor on the within-session variance of log pauses, so that a single pause is weak evidence.
_MIN_VARIANCE = 0.1
# Unseen bots may run several times faster or slower than those in the training data.
_MIN_BETWEEN_BOT_VARIANCE = 2.0

# Even users who mostly browse add about one product in fifteen to their cart.
_HIGH_CLICK_VOLUME_TEMPLATE = "{0}clicks >= 100 AND {0}clicks >= 0.99 * {0}actions"


class _PauseDistribution(NamedTuple):
    """Hierarchical model: log pauses are normal around a session mean, which is itself normal."""

    mean: float
    between_sessions: float
    within_sessions: float

    def log_likelihood(self) -> Column:
        """Return the joint log-likelihood of a session's pauses, up to a constant."""
        num_pauses = col("pauses")
        within_var = self.within_sessions
        dispersion_term = (num_pauses - 1) * math.log(within_var) + num_pauses * F.pow(
            "irregularity", 2
        ) / within_var
        session_mean_var = self.between_sessions + within_var / num_pauses
        mean_term = (
            ln(session_mean_var)
            + F.pow(ln("pace_seconds") - self.mean, 2) / session_mean_var
        )
        return when(num_pauses > 0, -(dispersion_term + mean_term) / 2).otherwise(0)


def score_automation(
    events_df: DataFrame, labels_df: DataFrame | None = None
) -> DataFrame:
    """Return each session's features, a `score` from 0 to 1, and an `automated` flag.

    `labels_df` holds `session_labels` rows to train on; the latest label per session is used. A
    single-action session has no pauses, so its score is the prior: the share of known bots.
    """
    sessions_df = materialize(_extract_session_features(events_df))
    user_totals_df = sessions_df.groupBy("user_id").agg(
        F.sum("clicks").alias("user_clicks"), F.sum("actions").alias("user_actions")
    )
    has_high_click_volume = expr(
        f"({_HIGH_CLICK_VOLUME_TEMPLATE.format('')} OR {_HIGH_CLICK_VOLUME_TEMPLATE.format('user_')}) IS TRUE"
    )
    examples_df = salted_join(
        sessions_df, user_totals_df, ["user_id"], "left"
    ).withColumn("tireless", has_high_click_volume)
    if labels_df is None:
        examples_df = examples_df.withColumn("machine", has_high_click_volume)
        training_filter = "machine OR purchases > 0"
    else:
        labels_by_session = labels_df.dropna(subset="automated").groupBy("session_id")
        latest_labels_df = labels_by_session.agg(
            max_by("automated", "label_id").alias("machine")
        )
        examples_df = examples_df.join(latest_labels_df, "session_id", "left")
        training_filter = "machine IS NOT NULL"
    examples_df, metrics = materialize_with_metrics(
        examples_df,
        expr("ln((count_if(machine) + 1) / (count_if(NOT machine) + 2)) AS log_odds"),
    )
    log_odds = lit(metrics["log_odds"])
    distributions = _fit_pause_distributions(examples_df.filter(training_filter))
    if len(distributions) == 2:
        log_odds += (
            distributions[True].log_likelihood() - distributions[False].log_likelihood()
        )
    score = when(col("tireless"), 1.0).otherwise(1 / (1 + exp(-log_odds)))
    return examples_df.withColumn("score", score).selectExpr(
        *sessions_df.columns, "score", "score > 0.5 AS automated"
    )


def exclude_automated_sessions(events_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Filter out events from sessions that `score_automation` flagged as automated."""
    automated_df = materialize(scores_df.filter("automated").select("session_id"))
    return salted_join(events_df, automated_df, ["session_id"], "left_anti")


def _fit_pause_distributions(examples_df: DataFrame) -> dict[bool, _PauseDistribution]:
    """Fit one pause distribution per class, keyed by the `machine` label."""
    moments_df = (
        examples_df.filter("pauses > 1")
        .groupBy("machine")
        .agg(
            expr("avg(ln(pace_seconds))"),
            expr("var_pop(ln(pace_seconds))"),
            expr("sum(pauses * irregularity * irregularity) / sum(pauses - 1)"),
            expr("avg(1 / pauses)"),
        )
    )
    distributions = {}
    for (
        is_bot,
        mean,
        session_mean_var,
        within_var,
        mean_inverse_count,
    ) in moments_df.collect():
        between_var = max(
            session_mean_var - within_var * mean_inverse_count,
            _MIN_BETWEEN_BOT_VARIANCE * is_bot,
        )
        distributions[is_bot] = _PauseDistribution(
            mean, between_var, max(within_var, _MIN_VARIANCE)
        )
    return distributions


def _extract_session_features(events_df: DataFrame) -> DataFrame:
    """Aggregate events into per-session features.

    `pace_seconds` is the geometric mean of the pauses, and `irregularity` is the standard deviation
    of their logarithms.
    """
    order_cols = ["event_time", "arrival_id"]
    actions_df = events_df.filter(
        f"{IS_SHOPPING} AND session_id != '' AND event_time IS NOT NULL"
    ).select("session_id", *order_cols, "user_id", "event_type")
    # A redelivered event has a zero pause, whose logarithm is null and so ignored by the aggregates.
    log_pause = "ln((unix_micros(event_time) - unix_micros(previous_time)) / 1e6)"
    latest_user_id = (
        "max_by(user_id, struct(event_time, arrival_id)) FILTER (WHERE user_id != '')"
    )
    return (
        with_lookbacks(
            actions_df,
            ["session_id"],
            order_cols,
            previous_time=max_before("event_time"),
        )
        .groupBy("session_id")
        .agg(
            expr(f"{latest_user_id} AS user_id"),
            expr("count(*) AS actions"),
            expr(f"count_if({IS_CLICK}) AS clicks"),
            expr(f"count_if({IS_PURCHASE}) AS purchases"),
            expr(f"count({log_pause}) AS pauses"),
            expr(f"coalesce(exp(avg({log_pause})), 0) AS pace_seconds"),
            expr(f"coalesce(stddev_pop({log_pause}), 0) AS irregularity"),
        )
    )
