"""Test that every deterministic analysis exactly matches its reference SQL."""

import pytest

from tests.support import assert_same_table, run_duckdb_sql
from tillstream.plans import (
    alerts,
    alerts_sql,
    events,
    events_sql,
    ingest,
    ingest_sql,
    live_tables,
    live_tables_sql,
    live_trends,
    live_trends_sql,
    metrics,
    metrics_sql,
    orders,
    orders_sql,
    sales,
    sales_sql,
    shoppers,
    shoppers_sql,
    trends,
    trends_sql,
)

SQL_BY_PLAN = {
    ingest.ingest_fanout_job: ingest_sql.LINES_IN_BOTH_SINKS,
    ingest.ingest_from_start_time: ingest_sql.LINES_FROM_START_TIME,
    ingest.finished_files_scan: ingest_sql.LINES_OF_FINISHED_FILES,
    ingest.history_backfill_job: ingest_sql.LINES_OF_LATEST_UPLOADS,
    ingest.archive_day_scan: ingest_sql.LINES_OF_ONE_DAY,
    ingest.archive_to_event_history_job: ingest_sql.ARCHIVED_EVENTS,
    events.decode_events: events_sql.DECODED_EVENTS,
    events.encode_events: events_sql.ENCODED_EVENTS,
    events.event_counts: events_sql.EVENT_COUNTS,
    events.product_interactions: events_sql.PRODUCT_INTERACTIONS,
    events.rejected_lines: events_sql.REJECTED_LINES,
    events.event_rule_violations: events_sql.RULE_VIOLATIONS,
    events.schema_drift: events_sql.FIELD_USAGE,
    events.batch_stream_reconciliation: events_sql.JOB_RECONCILIATION,
    metrics.daily_metrics_job: metrics_sql.SINGLE_DAY_METRICS,
    metrics.backfill_to_report_job: metrics_sql.REVENUE_REPORT_WITH_HISTORY,
    metrics.daily_partition_rewrite: metrics_sql.METRICS_AFTER_RERUN,
    metrics.ingest_to_alerts_and_metrics_job: metrics_sql.ALERTS_WITH_SALES,
    metrics.daily_metrics_range: metrics_sql.ALL_DAILY_METRICS,
    metrics.top_products: metrics_sql.TOP_PRODUCTS,
    metrics.catalog_partition_recovery: metrics_sql.TOTALS_PER_PARTITION,
    trends.trend_counts: trends_sql.TREND_COUNTS,
    trends.trend_alerts: trends_sql.TREND_ALERTS,
    trends.trend_late_replay: trends_sql.ON_TIME_AND_LATE_COUNTS,
    trends.watermark_loss_by_delay: trends_sql.LATE_DROPS_BY_WATERMARK_DELAY,
    trends.alert_release_delays: trends_sql.ALERT_EMIT_DELAYS,
    trends.future_clock_quarantine: trends_sql.FUTURE_TIMESTAMP_IMPACT,
    trends.ingest_gaps: trends_sql.INGEST_GAPS,
    trends.alert_episodes: trends_sql.ALERT_EPISODES,
    trends.alert_sales_lift: trends_sql.SALES_AROUND_ALERTS,
    trends.alert_threshold_sweep: trends_sql.ALERTS_BY_SETTING,
    trends.product_demand_spikes: trends_sql.DEMAND_SPIKES,
    alerts.alert_table_scan: alerts_sql.STORED_ALERTS,
    alerts.alert_first_keys: alerts_sql.CELLS_OF_FIRST_KEYS,
    alerts.alert_upsert: alerts_sql.MERGED_ALERTS,
    alerts.alert_cells: alerts_sql.ALERT_CELLS,
    alerts.alert_store_repair: alerts_sql.INCOMPLETE_ALERTS,
    live_trends.trend_alert_job: live_trends_sql.ALERTS_FROM_LINES,
    live_trends.trend_alert_restart: live_trends_sql.ALERTS_ACROSS_RESTART,
    live_trends.handoff_to_alert_cells_job: live_trends_sql.EXPORTED_CELLS,
    live_trends.live_alert_export_job: live_trends_sql.CELLS_BY_WAVE,
    live_trends.stream_trend_log: live_trends_sql.TREND_LOG,
    live_trends.stream_top_trending: live_trends_sql.LEADERBOARDS,
    live_trends.stream_category_trends: live_trends_sql.CATEGORY_TRENDS,
    live_tables.stream_daily_metrics: metrics_sql.LIVE_METRICS,
    live_tables.stream_shipment_status: live_tables_sql.SHIPMENT_STATUSES,
    live_tables.stream_deduplicate: live_tables_sql.DEDUPLICATED_EVENTS,
    live_tables.stream_cart_to_purchase: live_tables_sql.CART_CONVERSIONS,
    live_tables.stream_user_visits: live_tables_sql.USER_VISITS,
    live_tables.stream_stalled_orders: live_tables_sql.STALLED_ORDERS,
    sales.category_rollup: sales_sql.CATEGORY_ROLLUP,
    sales.category_leaders: sales_sql.CATEGORY_LEADERS,
    sales.rolling_product_metrics: sales_sql.ROLLING_PRODUCT_METRICS,
    sales.revenue_concentration: sales_sql.REVENUE_CONCENTRATION,
    sales.metrics_restatement: sales_sql.RESTATED_SALES,
    sales.price_history: sales_sql.PRICE_PERIODS,
    sales.price_list_audit: sales_sql.PRICE_LIST_AUDIT,
    sales.products_bought_together: sales_sql.PRODUCTS_BOUGHT_TOGETHER,
    sales.frequent_product_sets: sales_sql.FREQUENT_PRODUCT_SETS,
    shoppers.session_funnel: shoppers_sql.SESSION_FUNNEL,
    shoppers.cart_abandonment: shoppers_sql.ABANDONED_CARTS,
    shoppers.purchase_click_attribution: shoppers_sql.ATTRIBUTED_PURCHASES,
    shoppers.cohort_retention: shoppers_sql.COHORT_RETENTION,
    shoppers.shopper_identity_groups: shoppers_sql.IDENTITY_GROUPS,
    orders.order_ledger_merge: orders_sql.ORDER_LEDGER,
    orders.delivery_times: orders_sql.DELIVERY_TIMES,
    orders.delivery_curves: orders_sql.DELIVERY_CURVES,
    orders.shipment_transitions: orders_sql.STATUS_TRANSITIONS,
    orders.daily_order_backlog: orders_sql.DAILY_BACKLOG,
}

parametrize_analyses = pytest.mark.parametrize(
    "analysis", SQL_BY_PLAN, ids=lambda plan: plan.__name__
)


@parametrize_analyses
def test_matches_sql_on_stored_tables(spark, data_dir, analysis):
    tables_dir = f"{data_dir}/sf0.001"
    assert_same_table(
        analysis(spark, tables_dir).toArrow(),
        run_duckdb_sql(tables_dir, SQL_BY_PLAN[analysis]),
    )


@parametrize_analyses
@pytest.mark.usefixtures("small_keys_are_hot")
def test_matches_sql_on_edge_case_tables_with_hot_keys(spark, awkward_tables, analysis):
    expected = run_duckdb_sql(awkward_tables, SQL_BY_PLAN[analysis])
    assert expected.num_rows > 0
    assert_same_table(analysis(spark, awkward_tables).toArrow(), expected)
