"""Logistic regression on plain columns, and ranking metrics for its scores."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

_SCORE_BINS = 10_000


def fit_classifier(
    examples_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit the boolean `label` on non-null SQL `features`; return its probability as a column.

    The column can be evaluated on any DataFrame, including a streaming one. Unless both classes are
    present, no model is fitted and the column is a constant: the Laplace-smoothed positive rate.
    """
    feature_exprs = [f"double({feature})" for feature in features]
    training_df = examples_df.select(
        array_to_vector(expr(f"array({', '.join(feature_exprs)})")).alias("x"),
        expr(f"double({label}) AS y"),
    )
    total, positives = training_df.selectExpr("count(*)", "count_if(y = 1)").first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    model = LogisticRegression(
        featuresCol="x", labelCol="y", regParam=1e-3, tol=1e-4
    ).fit(training_df)
    terms = [
        f"{weight}D * {feature_expr}"
        for weight, feature_expr in zip(model.coefficients, feature_exprs)
    ]
    return expr(f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))")


def smoothed_log_odds(hits: str, trials: str, prior: str, weight: float) -> str:
    """Return SQL for the log odds of a rate smoothed toward `prior` by `weight` pseudo-counts."""
    hits = f"coalesce({hits}, 0)"
    trials = f"coalesce({trials}, 0)"
    return f"ln(({hits} + {weight} * {prior}) / ({trials} - {hits} + {weight} * (1 - {prior})))"


def base_rate(examples_df: DataFrame, label: str) -> Column:
    """Return the positive rate of `label`, Laplace-smoothed to stay strictly between 0 and 1."""
    return examples_df.selectExpr(f"(count_if({label}) + 1) / (count(*) + 2)").scalar()


@dataclass(frozen=True)
class RankingMetrics:
    """Metrics that compare scores with labels. A metric is None if undefined for the data."""

    rows: int
    positive_share: float | None
    mean_score: float | None
    area_under_roc: float | None


def evaluate_ranking(scored_df: DataFrame, score: str, label: str) -> RankingMetrics:
    """Evaluate scores in [0, 1] using a histogram. Scores within 1/10,000 may count as ties."""
    bins = (
        scored_df.groupBy(expr(f"floor({score} * {_SCORE_BINS})"))
        .agg(count_if(label), count_if(~col(label)), F.sum(score))
        .collect()
    )
    positives = negatives = 0
    concordant_pairs = score_sum = 0.0
    for _, bin_positives, bin_negatives, bin_score_sum in sorted(bins):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
        score_sum += bin_score_sum
    num_rows = positives + negatives
    return RankingMetrics(
        num_rows,
        positive_share=positives / num_rows if num_rows else None,
        mean_score=score_sum / num_rows if num_rows else None,
        area_under_roc=(
            concordant_pairs / (positives * negatives)
            if positives * negatives
            else None
        ),
    )
