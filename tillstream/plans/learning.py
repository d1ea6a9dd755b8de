"""Models trained on the event history. Predictive models are evaluated on a time-based holdout."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.clock import utc_start_of_day, utc_date
from tillstream.models import (
    automation,
    delay_risk,
    forecast,
    propensity,
    segments,
    similarity,
)
from tillstream.models.classifier import evaluate_ranking
from tillstream.models.recommendations import CategoryAffinityModel
from tillstream.operators.metrics import METRIC_FIELDS, daily_product_metrics
from tillstream.operators.trends import (
    INTERACTION_FIELDS,
    filter_interactions,
    trend_alerts,
    trend_counts,
)
from tillstream.sources.tables import read_table
from tillstream.streaming.replay import split_at_timestamps

log = logging.getLogger(__name__)


def purchase_propensity(
    spark: SparkSession, tables: str, cutoff_date: str = "2025-03-24"
) -> DataFrame:
    """Predict the purchase probability of sessions that start on or after `cutoff_date`.

    A session is scored at its third click or cart add, early enough to act on. The model is trained
    only on earlier sessions. `purchased` is the label, and evaluation metrics are logged.
    """
    scored = propensity.score_sessions(
        read_table(spark, tables, "shop_events"), cutoff_date
    )
    log.info("purchase propensity: %s", evaluate_ranking(scored, "score", "purchased"))
    return scored


def shipment_delay_risk(
    spark: SparkSession, tables: str, cutoff_date: str = "2025-03-17"
) -> DataFrame:
    """Predict the shipment delay probability of orders placed on or after `cutoff_date`.

    `risk` uses only the order contents and the outcomes of earlier orders. `delayed` is the label,
    and evaluation metrics are logged.
    """
    scored = delay_risk.score_orders(
        read_table(spark, tables, "shop_events"), cutoff_date
    )
    log.info("shipment delay risk: %s", evaluate_ranking(scored, "risk", "delayed"))
    return scored


def product_recommendations(
    spark: SparkSession, tables: str, cutoff_date: str = "2025-03-24"
) -> DataFrame:
    """Recommend ten new products per shopper, training on events ingested before `cutoff_date`.

    One row per shopper and `position`. Recommendations are evaluated on the later events, and their
    hits are logged alongside those of a popularity baseline.
    """
    train_events, test_events = split_at_timestamps(
        read_table(spark, tables, "shop_events"), utc_start_of_day(cutoff_date)
    )
    model = CategoryAffinityModel(train_events)
    log.info("product recommendations: %s", model.hits(test_events))
    return model.recommendations


def product_demand_forecast(
    spark: SparkSession, tables: str, first_day: str = "2025-03-24"
) -> DataFrame:
    """Forecast purchases per product for the week from `first_day`, with baseline and actuals.

    One row per day and product with prior sales. `baseline` is the historical daily mean, and
    `forecast` adds weekly seasonality. Error metrics for both are logged.
    """
    forecasts = forecast.forecast_week(
        read_table(spark, tables, "shop_events"), first_day
    )
    log.info("product demand forecast: %s", forecast.evaluate_forecast(forecasts))
    return forecasts


def shopper_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster shoppers into five segments by recency and volume of browsing and purchasing.

    One row per shopper, with the four k-means features. `segment` IDs are arbitrary; inspect each
    segment's features to interpret it.
    """
    return segments.segment_shoppers(read_table(spark, tables, "shop_events"))


def similar_products(spark: SparkSession, tables: str) -> DataFrame:
    """Find five similar products per product from sessions, validated against the price list.

    Only products seen in at least five sessions are included. Category is not a model feature, so
    `same_category` provides an independent check.
    """
    similar = similarity.find_similar_products(read_table(spark, tables, "shop_events"))
    return similarity.with_same_category(
        similar, read_table(spark, tables, "price_list")
    )


def automated_traffic_detection(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each session as human or automated (crawler or script).

    One row per session, with its features, a `score` from 0 to 1 and the `automated` flag. The
    fewer inter-event gaps a session has, the less weight they carry in its score.
    """
    return automation.score_automation(read_table(spark, tables, "shop_events"))


def human_daily_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily product metrics without automated sessions, whose clicks lower conversion.

    The schema matches the published table, so the two can be compared row by row.
    """
    events = _load_human_events(spark, tables, "ingest_time", *METRIC_FIELDS)
    return daily_product_metrics(events, utc_date("ingest_time"))


def human_trend_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute trend alerts without automated sessions.

    Alerts that appear in `trend_alerts` but not here were triggered by automated traffic.
    """
    events = _load_human_events(spark, tables, *INTERACTION_FIELDS)
    return trend_alerts(trend_counts(filter_interactions(events)))


def _load_human_events(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    events = read_table(spark, tables, "shop_events")
    projected = events.select("session_id", "arrival_id", *columns)
    return automation.exclude_automated_sessions(
        projected, automation.score_automation(events)
    )
