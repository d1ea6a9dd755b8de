"""Analysis of ingestion gaps and the impact of late-arriving data on trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lag,
    lit,
    sequence,
    unix_seconds,
)

from tillstream.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    millis_between,
    epoch_period_index,
    utc_date,
)
from tillstream.functions.measures import count_where
from tillstream.operators.ordered import with_lookbacks, max_before, min_before
from tillstream.operators.skew import salted_join
from tillstream.operators.trends import DEFAULT_TRENDS, TrendSettings, trend_alerts
from tillstream.scratch import materialize


def replay_trends(
    interactions: DataFrame, settings: TrendSettings = DEFAULT_TRENDS
) -> DataFrame:
    """Count on-time (`count`) and late (`missed`) interactions per product and window.

    The replay advances the watermark after every interaction, so `missed` is an upper bound on
    what a streaming job would drop.
    """
    return (
        _compute_window_lateness(interactions, settings)
        .groupBy("product_id", "window_end")
        .agg(
            count_where(f"overdue < {settings.delay_seconds}").alias("count"),
            count_where(f"overdue >= {settings.delay_seconds}").alias("missed"),
        )
        .selectExpr(
            "product_id",
            "count",
            f"window_end - INTERVAL {settings.window_seconds} SECONDS AS window_start",
            "window_end",
            "missed",
        )
    )


def late_loss_by_watermark_delay(
    interactions: DataFrame,
    delays: Sequence[int],
    settings: TrendSettings = DEFAULT_TRENDS,
) -> DataFrame:
    """Count late interactions and the alerts lost to them for each watermark delay, in seconds."""
    # An interaction is late if it misses its first window, and fully late if it misses its last.
    seconds_to_end_sql = "unix_seconds(window_end) - unix_seconds(event_time)"
    windowed = _compute_window_lateness(interactions, settings).selectExpr(
        "*",
        f"{seconds_to_end_sql} <= {settings.slide_seconds} AS is_first",
        f"{seconds_to_end_sql} > {settings.window_seconds - settings.slide_seconds} AS is_last",
    )
    window_aggs = ["count(*) AS held", "count_if(is_last) AS interactions"]
    summary_aggs = []
    for delay in dict.fromkeys(delays):
        window_aggs += [
            f"count_if(overdue < {delay}) AS counted_{delay}",
            f"count_if(is_first AND overdue >= {delay}) AS late_{delay}",
            f"count_if(is_last AND overdue >= {delay}) AS fully_late_{delay}",
        ]
        is_alert_lost = (
            f"held >= {settings.threshold} AND counted_{delay} < {settings.threshold}"
        )
        summary_aggs.append(f"""struct(
                {delay} AS delay_seconds,
                coalesce(sum(interactions), 0) AS interactions,
                coalesce(sum(late_{delay} - fully_late_{delay}), 0) AS partly_late,
                coalesce(sum(fully_late_{delay}), 0) AS fully_late,
                count_if({is_alert_lost}) AS lost_alerts)""")
    return (
        windowed.groupBy("product_id", "window_end")
        .agg(*map(expr, window_aggs))
        .selectExpr(f"array({', '.join(summary_aggs)}) AS by_delay")
        .select(inline("by_delay"))
    )


def _compute_window_lateness(
    interactions: DataFrame, settings: TrendSettings
) -> DataFrame:
    """Return one row per interaction and window, with its lateness in seconds as `overdue`.

    Lateness is the maximum event time of earlier arrivals minus the window end. It is negative
    if event time had not yet reached the window end.
    """
    with_max_event_time = with_lookbacks(
        interactions.select("ingest_time", "arrival_id", "product_id", "event_time"),
        keys=[],
        order=["ingest_time", "arrival_id"],
        clock=max_before("unix_seconds(event_time)"),
    )
    slide = settings.slide_seconds
    last_window_end = (
        epoch_period_index("event_time", slide) * slide + settings.window_seconds
    )
    window_offsets = lit([slide * i for i in range(settings.windows_per_event)])
    # Assign windows manually: Spark fails to compile the aggregates of
    # `late_loss_by_watermark_delay` over the built-in `window` function.
    return (
        with_max_event_time.withColumn("earlier_by", explode(window_offsets))
        .withColumn("end_second", last_window_end - col("earlier_by"))
        .filter("end_second > unix_seconds(event_time)")
        .selectExpr(
            "product_id",
            "event_time",
            "timestamp_seconds(end_second) AS window_end",
            "coalesce(clock - end_second, -1) AS overdue",
        )
    )


def attribute_dropped_interactions(
    interactions: DataFrame, settings: TrendSettings = DEFAULT_TRENDS
) -> DataFrame:
    """Return interactions dropped from all windows, with the arrival that set the watermark.

    `blamed` is the id of the earlier arrival with the maximum event time. Ties go to the first
    to arrive.
    """
    event_time_key_sql = (
        "struct(event_time, -unix_micros(ingest_time), ~arrival_id AS inverted_id)"
    )
    with_max_event_time = with_lookbacks(
        interactions.select("ingest_time", "arrival_id", "event_time"),
        keys=[],
        order=["ingest_time", "arrival_id"],
        clock=max_before(event_time_key_sql),
    )
    slide = settings.slide_seconds
    last_window_end = (
        epoch_period_index("event_time", slide) * slide + settings.window_seconds
    )
    dropped = with_max_event_time.filter(
        unix_seconds("clock.event_time") >= last_window_end + settings.delay_seconds
    )
    return dropped.selectExpr(
        "arrival_id", "ingest_time", "~clock.inverted_id AS blamed"
    )


def compute_alert_latency(
    interactions: DataFrame, settings: TrendSettings = DEFAULT_TRENDS
) -> DataFrame:
    """Compute the earliest streaming emit time and the latency of each window with `alerts`.

    Alerts are derived from `replay_trends`. A window closes only when a later interaction advances
    the watermark, so idle periods and outages delay its alerts. `released_at` is null for a window
    that is still open, and `wait_ms` is negative if producer clock skew closed it early.
    """
    first_arrivals = interactions.groupBy(
        unix_seconds("event_time").alias("second")
    ).agg(F.min("ingest_time").alias("first_arrival"))
    window_close_times = trend_alerts(
        replay_trends(interactions, settings), settings
    ).select(
        (unix_seconds("window_end") + settings.delay_seconds).alias("second"), "row_key"
    )
    timeline = materialize(
        first_arrivals.unionByName(window_close_times, allowMissingColumns=True)
        .groupBy("second")
        .agg(
            F.min("first_arrival").alias("first_arrival"),
            count("row_key").alias("alerts"),
        )
    )
    return (
        with_lookbacks(
            timeline, [], ["-second"], first_later_arrival=min_before("first_arrival")
        )
        .filter("alerts > 0")
        .selectExpr(
            f"timestamp_seconds(second - {settings.delay_seconds}) AS window_end",
            "alerts",
            "least(first_arrival, first_later_arrival) AS released_at",
        )
        .withColumn("wait_ms", millis_between("window_end", "released_at"))
    )


def find_ingest_gaps(events: DataFrame, longer_than_seconds: int = 60) -> DataFrame:
    """Find ingestion gaps and count the events that occurred during each but arrived after it."""
    gaps = materialize(_find_arrival_gaps(events, longer_than_seconds))
    gap_hours = sequence(
        epoch_period_index("gap_start", SECONDS_PER_HOUR),
        epoch_period_index("gap_end", SECONDS_PER_HOUR),
    )
    delayed_events = events.filter("event_time < ingest_time").select(
        epoch_period_index("event_time", SECONDS_PER_HOUR).alias("hour"),
        "event_time",
        "arrival_id",
    )
    # Bucket the range join by hour. Gaps do not overlap, so each event has only a few candidates.
    events_in_gaps = (
        salted_join(
            delayed_events, gaps.withColumn("hour", explode(gap_hours)), ["hour"]
        )
        .filter("event_time > gap_start AND event_time < gap_end")
        .selectExpr("gap_start", "gap_end", "1 AS events")
    )
    return (
        events_in_gaps.union(gaps.selectExpr("gap_start", "gap_end", "0"))
        .groupBy("gap_start", "gap_end")
        .agg(
            millis_between("gap_start", "gap_end").alias("gap_ms"),
            F.sum("events").alias("held_events"),
        )
    )


def _find_arrival_gaps(events: DataFrame, longer_than_seconds: int) -> DataFrame:
    """Find gaps between time buckets, within and across days. No gap fits inside one bucket."""
    bucket_spans = events.groupBy(
        utc_date("ingest_time").alias("day"),
        epoch_period_index("ingest_time", longer_than_seconds),
    ).agg(F.min("ingest_time").alias("first"), F.max("ingest_time").alias("last"))
    day_spans = bucket_spans.groupBy("day").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )

    def find_gaps(spans: DataFrame, window_spec: WindowSpec) -> DataFrame:
        return spans.select(
            lag("last").over(window_spec).alias("gap_start"),
            col("first").alias("gap_end"),
        )

    intraday_gaps = find_gaps(bucket_spans, Window.partitionBy("day").orderBy("first"))
    cross_day_gaps = find_gaps(day_spans, Window.orderBy("first"))
    return intraday_gaps.union(cross_day_gaps).filter(
        f"unix_micros(gap_end) - unix_micros(gap_start) > {longer_than_seconds * MICROS_PER_SECOND}"
    )
