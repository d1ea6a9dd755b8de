"""Segment shoppers by the frequency and recency of their browsing and purchases."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lit

from tillstream.functions.clock import utc_date
from tillstream.functions.measures import IS_SHOPPING, event_type_counts
from tillstream.scratch import materialize, materialize_with_metrics

SEGMENT_FEATURES = ("clicks", "add_to_cart", "purchases", "idle_days")


def segment_shoppers(
    events: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each shopper's features and `segment`, from k-means on standardised log features."""
    activity, metrics = materialize_with_metrics(
        events.filter(f"{IS_SHOPPING} AND user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*event_type_counts(), utc_date("max(ingest_time)").alias("last_day")),
        F.max("last_day").alias("day"),
    )
    idle_days = datediff(lit(metrics["day"]).cast("date"), "last_day")
    shoppers = activity.withColumn("idle_days", idle_days).select(
        "user_id", *SEGMENT_FEATURES
    )
    stddevs = shoppers.selectExpr(
        *(f"stddev_pop(log1p({name}))" for name in SEGMENT_FEATURES)
    ).first()
    if not any(stddevs):
        return shoppers.withColumn("segment", lit(0))

    # Skip mean centring, since it does not change the distances between points.
    scaled_sql = ", ".join(
        f"log1p({name}) / {stddev or 1}D"
        for name, stddev in zip(SEGMENT_FEATURES, stddevs)
    )
    feature_vector = array_to_vector(expr(f"array({scaled_sql})")).alias("features")
    # Collapse shoppers with identical features into one weighted point to speed up each iteration.
    weighted_points = materialize(shoppers.groupBy(*SEGMENT_FEATURES).count()).select(
        feature_vector, "count"
    )
    model = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="count",
        predictionCol="segment",
        tol=0.02,
        maxIter=100,
    ).fit(weighted_points)
    return model.transform(shoppers.select("*", feature_vector)).drop("features")
