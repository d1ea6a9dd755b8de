"""Forecast daily purchases per product."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, expr, lit

from tillstream.dates import checked_day
from tillstream.functions.clock import utc_date
from tillstream.functions.measures import IS_PURCHASE
from tillstream.scratch import materialize

_WEEKDAYS = range(7)


@dataclass(frozen=True)
class ForecastErrors:
    """Sums of squared errors for the forecast and baseline, with total actual `purchases`."""

    purchases: int
    forecast: float
    baseline: float


def forecast_week(
    events: DataFrame, first_day: str, prior_purchases: int = 30
) -> DataFrame:
    """Forecast seven days of purchases from `first_day` for each product sold before that day.

    `baseline` is the product's historical daily mean. `forecast` scales it by the shop-wide
    weekday seasonality, then by the product's own weekday factor. Both factors are smoothed
    toward 1 with a pseudo-count of `prior_purchases`. `actual` is the observed purchase count.
    """
    start_date = date.fromisoformat(checked_day(first_day))
    # Offsets are days since the forecast start, so offsets equal modulo 7 share a weekday.
    product_sales = materialize(
        events.filter(f"{IS_PURCHASE} AND product_id IS NOT NULL")
        .withColumn("offset", datediff(utc_date("ingest_time"), lit(start_date)))
        .groupBy("product_id")
        .agg(
            F.min("offset").alias("first_offset"),
            expr("count_if(offset < 0) AS sold"),
            expr(
                f"{_weekday_array_sql('count_if(offset < 0 AND pmod(offset, 7) = {})')} AS earlier"
            ),
            expr(f"{_weekday_array_sql('count_if(offset = {})')} AS actual"),
        )
        .filter("sold > 0")
    )
    history_days, shop_sales = product_sales.selectExpr(
        "coalesce(-min(first_offset), 1)",
        _weekday_array_sql("coalesce(sum(earlier[{}]), 0)"),
    ).first()
    weekday_counts = [(history_days + weekday) // 7 for weekday in _WEEKDAYS]
    shop_factors = [
        (sales + prior_purchases)
        / (sum(shop_sales) / history_days * num_days + prior_purchases)
        for sales, num_days in zip(shop_sales, weekday_counts)
    ]

    weekday = col("weekday")
    baseline = col("sold") / history_days
    seasonal_baseline = baseline * lit(shop_factors)[weekday]
    product_factor = (col("earlier")[weekday] + prior_purchases) / (
        seasonal_baseline * lit(weekday_counts)[weekday] + prior_purchases
    )
    return product_sales.selectExpr(
        "product_id", "sold", "earlier", "posexplode(actual) AS (weekday, actual)"
    ).select(
        "product_id",
        date_add(lit(start_date), weekday).alias("day"),
        "actual",
        baseline.alias("baseline"),
        (seasonal_baseline * product_factor).alias("forecast"),
    )


def evaluate_forecast(forecasts: DataFrame) -> ForecastErrors:
    """Sum the squared errors of the forecast and the baseline against actual purchases."""
    return ForecastErrors(
        *forecasts.selectExpr(
            "coalesce(sum(actual), 0)",
            "coalesce(sum(pow(forecast - actual, 2)), 0)",
            "coalesce(sum(pow(baseline - actual, 2)), 0)",
        ).first()
    )


def _weekday_array_sql(template: str) -> str:
    return f"array({', '.join(template.format(weekday) for weekday in _WEEKDAYS)})"
