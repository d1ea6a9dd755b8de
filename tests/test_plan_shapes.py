"""Check the physical plans of the core jobs, where a harmless-looking edit can double the cost."""

import re

import pytest

from tillstream.functions.clock import is_ingested_between, utc_date
from tillstream.operators.metrics import METRIC_FIELDS, daily_product_metrics
from tillstream.operators.trends import decode_interactions, trend_alerts, trend_counts
from tillstream.operators.wire import decode_events
from tillstream.plans import alerts, events, metrics, trends
from tillstream.session import overriding
from tillstream.sources.tables import read_table


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df):
        with overriding(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def metrics_of(lines):
    return daily_product_metrics(
        decode_events(lines, METRIC_FIELDS), utc_date("ingest_time")
    )


def alerts_of(lines):
    return trend_alerts(trend_counts(decode_interactions(lines)))


@pytest.mark.parametrize("job", [metrics_of, alerts_of])
def test_lines_are_parsed_once_and_preaggregated_before_single_shuffle(
    spark, awkward_tables, plan_of, job
):
    plan = plan_of(job(read_table(spark, awkward_tables, "event_log")))
    _, before_shuffle = plan.split("Exchange")
    assert plan.count("from_json(") == 1
    assert "partial_" in before_shuffle and "Python" not in plan


def test_trend_counts_use_column_pruning_and_predicate_pushdown(
    spark, awkward_tables, plan_of
):
    plan = plan_of(trends.trend_counts(spark, awkward_tables))
    columns = re.findall(r"(\w+):", plan.rpartition("ReadSchema:")[2])
    assert columns == ["event_id", "event_type", "event_time", "product_id"]
    assert "In(event_type" in plan.rpartition("PushedFilters")[2]


def test_date_range_filter_is_pushed_down(spark, awkward_tables, plan_of):
    events_df = read_table(spark, awkward_tables, "shop_events")
    plan = plan_of(events_df.filter(is_ingested_between("2025-03-10", "2025-03-11")))
    assert "GreaterThanOrEqual(ingest_time" in plan and "LessThan(ingest_time" in plan


def test_top_products_apply_window_group_limit_before_shuffle(
    spark, awkward_tables, plan_of
):
    before_shuffle = plan_of(metrics.top_products(spark, awkward_tables)).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in before_shuffle


def test_alert_table_scan_pivots_cells_in_single_aggregation(
    spark, awkward_tables, plan_of
):
    plan = plan_of(alerts.alert_table_scan(spark, awkward_tables))
    assert plan.count("Exchange") == 1 and "partial_max" in plan


def test_schema_drift_does_not_parse_json_before_first_shuffle(
    spark, awkward_tables, plan_of
):
    first_stage = plan_of(events.schema_drift(spark, awkward_tables)).rpartition(
        "Exchange"
    )[2]
    assert "from_json" not in first_stage
