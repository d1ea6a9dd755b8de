"""DuckDB reference queries for `tillstream.plans.metrics`."""

from tillstream.plans.common_sql import (
    CATEGORY,
    INGEST_DAY,
    LIVE_LINES,
    LOG_LINES,
    MEASURES,
    UPLOADED_LINES,
    alerts,
    round_to_cents,
    closed_trends,
    decode_lines,
    decode_interactions,
)


def _build_metrics_query(events_sql: str, day_expr: str) -> str:
    return f"""
        SELECT product_id, {CATEGORY} AS category, {MEASURES}, {day_expr} AS reference_date
        FROM ({events_sql}) WHERE product_id IS NOT NULL GROUP BY product_id, {CATEGORY}, {day_expr}"""


LIVE_METRICS = _build_metrics_query(decode_lines(LIVE_LINES), "archive_date")
_ARCHIVE_METRICS = _build_metrics_query(
    decode_lines(f"({LIVE_LINES}) UNION ALL BY NAME ({UPLOADED_LINES})"), "archive_date"
)
_TOTAL_REVENUE = round_to_cents("sum(revenue::DECIMAL(18, 2))")

SINGLE_DAY_METRICS = (
    f"SELECT * FROM ({LIVE_METRICS}) WHERE reference_date = '2025-04-04'"
)

REVENUE_REPORT_WITH_HISTORY = f"""
    SELECT product_id, category, purchases, revenue, conversion_rate_pct, reference_date
    FROM ({_ARCHIVE_METRICS}) WHERE reference_date = '2025-04-04' ORDER BY revenue DESC"""

METRICS_AFTER_RERUN = f"""
    SELECT * FROM ({_ARCHIVE_METRICS}) WHERE reference_date IN ('2025-04-02', '2025-04-04')
    UNION ALL
    SELECT * FROM ({LIVE_METRICS})
    WHERE reference_date NOT IN ('2025-04-02', '2025-04-04')"""

ALERTS_WITH_SALES = f"""
    WITH sales AS (
        SELECT reference_date AS day, product_id, sum(clicks)::BIGINT AS clicks,
            sum(purchases)::BIGINT AS purchases, {_TOTAL_REVENUE} AS revenue
        FROM ({LIVE_METRICS}) GROUP BY ALL),
    raised AS (
        SELECT strftime(window_start, '%Y-%m-%d') AS day, product_id, count(*) AS alerts,
            max(count) AS peak_count
        FROM ({alerts(closed_trends(decode_interactions(LOG_LINES)))}) GROUP BY ALL)
    SELECT day, product_id, coalesce(COLUMNS(* EXCLUDE (day, product_id)), 0)
    FROM sales FULL JOIN raised USING (day, product_id)"""

ALL_DAILY_METRICS = _build_metrics_query("SELECT * FROM shop_events", INGEST_DAY)

TOP_PRODUCTS = f"""
    SELECT *, row_number() OVER (
        PARTITION BY reference_date ORDER BY revenue DESC, product_id, category)::INT AS position
    FROM ({ALL_DAILY_METRICS}) QUALIFY position <= 50"""

TOTALS_PER_PARTITION = f"""
    SELECT reference_date, count(*) AS metric_rows, sum(purchases)::BIGINT AS purchases,
        {_TOTAL_REVENUE} AS revenue
    FROM ({ALL_DAILY_METRICS}) GROUP BY ALL"""
