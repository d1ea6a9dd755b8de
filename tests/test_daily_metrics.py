from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from tests.support import (
    DAY,
    collect_row_multiset,
    list_data_files,
    make_event,
    events,
    make_df,
    make_event_line,
    make_log_lines_df,
    collect_rows,
)
from tillstream.functions.clock import utc_date
from tillstream.functions.measures import percentage
from tillstream.jobs.daily_metrics import (
    EventCounts,
    publish_event_history,
    refresh_stale_days,
    run_daily_metrics,
)
from tillstream.operators import sales
from tillstream.operators.metrics import daily_product_metrics
from tillstream.plans.metrics import catalog_listing
from tillstream.sources.archive import RawArchive
from tillstream.sources.warehouse import MetricsTable


@pytest.fixture
def archive(spark, tmp_path):
    return RawArchive(spark, str(tmp_path / "archive"))


@pytest.fixture
def table(spark, tmp_path, database):
    return MetricsTable(spark, str(tmp_path / "the warehouse"), database)


def test_daily_job_publishes_metrics_returns_counts_and_prints_preview(
    spark, archive, table, capsys
):
    journey_lines = [
        make_event_line("click", event_time="not read by this job", event_id=None),
        make_event_line("add_to_cart", quantity=1, unit_price=199.9),
        make_event_line("purchase", quantity=1, unit_price=199.9),
        make_event_line("shipment_update", product_id=None),
        "not an event",
    ]
    archive.store(
        make_log_lines_df(spark, [*enumerate(journey_lines), (DAY, make_event_line())])
    )
    counts = run_daily_metrics(archive, table, "2025-03-10")
    assert counts == EventCounts(valid_events=4, product_events=3)
    assert collect_rows(spark.sql(f"SELECT * FROM {table.name}")) == [
        ("p", "c", 1, 1, 1, 1, 199.9, 100.0, "2025-03-10")
    ]
    assert Path(table.path, "_SUCCESS").exists()
    assert "199.9" in capsys.readouterr().out


def test_run_date_defaults_to_yesterday(spark, archive, table):
    now = datetime.now(UTC)
    lines = [
        (now - timedelta(days=days_ago), make_event_line(product_id=str(days_ago)))
        for days_ago in range(3)
    ]
    archive.store(make_df(spark, "ingest_time TIMESTAMP, line STRING", lines))
    run_daily_metrics(archive, table, preview_rows=0)
    assert collect_rows(table.read(), "product_id") == [("1",)]


@pytest.mark.parametrize(
    "day", ["2025-3-10", "20250310", "2025-02-30", "*", "", "' OR '1'='1"]
)
def test_rejects_malformed_date(archive, table, day):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        run_daily_metrics(archive, table, day)
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        table.revenue_report(day)


def test_rerun_without_product_events_clears_only_that_partition(spark, archive, table):
    next_day_event = make_event(ingest_time=datetime(2025, 3, 11, tzinfo=UTC))
    publish_event_history(events(spark, [make_event(), next_day_event]), table)
    next_day_files = list_data_files(Path(table.path, "reference_date=2025-03-11"))
    archive.store(make_log_lines_df(spark, [(0, "{}")]))
    assert run_daily_metrics(archive, table, "2025-03-10") == EventCounts(1, 0)
    assert run_daily_metrics(archive, table, "2025-03-01") == EventCounts(0, 0)
    assert collect_rows(table.read(), "reference_date") == [("2025-03-11",)]
    assert (
        list_data_files(Path(table.path, "reference_date=2025-03-11")) == next_day_files
    )


def test_failed_publish_preserves_existing_data(spark, table):
    publish_event_history(events(spark, [make_event()]), table)
    rows_before = collect_row_multiset(table.read())
    metrics_df = daily_product_metrics(
        events(spark, [make_event(), make_event()]), utc_date("ingest_time")
    )
    with pytest.raises(Exception, match="disk full"):
        table.publish(
            metrics_df.filter("if(clicks > 1, raise_error('disk full'), true)")
        )
    assert collect_row_multiset(table.read()) == rows_before


def test_date_range_is_inclusive(spark, table):
    daily_events = [
        make_event(ingest_time=datetime(2025, 3, day, tzinfo=UTC))
        for day in range(1, 6)
    ]
    publish_event_history(
        events(spark, daily_events), table, "2025-03-02", "2025-03-04"
    )
    assert table.stored_days() == ["2025-03-02", "2025-03-03", "2025-03-04"]


def test_report_is_sorted_by_revenue_descending(spark, table):
    prices = {"cheap": 1.0, "dear": 9.0, "fair": 5.0}
    purchases = [
        make_event("purchase", product_id=p, quantity=1, unit_price=prices[p])
        for p in prices
    ]
    publish_event_history(events(spark, purchases), table)
    report = collect_rows(table.revenue_report("2025-03-10"), "product_id", "revenue")
    assert report == [("dear", 9.0), ("fair", 5.0), ("cheap", 1.0)]


def test_register_discovers_existing_partitions_and_later_ones_need_recovery(
    spark, table
):
    def make_metrics_df(day):
        clicks_df = events(
            spark, [make_event(ingest_time=datetime(2025, 3, day, tzinfo=UTC))]
        )
        return daily_product_metrics(clicks_df, utc_date("ingest_time"))

    table.write_partitions(make_metrics_df(1))
    table.register()
    table.write_partitions(make_metrics_df(2))
    assert table.read().count() == 1
    table.recover_partitions()
    assert table.read().count() == 2


def test_register_rejects_table_registered_at_another_location(spark, table, tmp_path):
    table.register()
    with pytest.raises(ValueError, match="is registered at"):
        MetricsTable(spark, str(tmp_path / "other"), table.database).register()


def test_catalog_lists_metrics_table_schema(spark, awkward_tables, database):
    spark.range(1).createOrReplaceTempView("not_permanent")
    listing_df = catalog_listing(spark, awkward_tables, database)
    listed_tables = set(collect_rows(listing_df, "database_name", "table_name"))
    assert listed_tables == {(database, "daily_product_metrics")}
    assert collect_rows(
        listing_df, "position", "column_name", "data_type", "is_partition"
    ) == [
        (1, "product_id", "string", False),
        (2, "category", "string", False),
        (3, "clicks", "bigint", False),
        (4, "add_to_cart", "bigint", False),
        (5, "purchases", "bigint", False),
        (6, "units_sold", "bigint", False),
        (7, "revenue", "double", False),
        (8, "conversion_rate_pct", "double", False),
        (9, "reference_date", "string", True),
    ]


def test_conversion_rate_rounds_half_up(spark):
    cases = [
        (2, 0, 0.0),
        (3, 2, 150.0),
        (1, 32, 3.13),
        (201, 20_000, 1.01),
        (1, 3, 33.33),
    ]
    counts_df = make_df(spark, "purchases BIGINT, clicks BIGINT", cases)
    assert (
        collect_rows(counts_df.withColumn("rate", percentage("purchases", "clicks")))
        == cases
    )


def test_revenue_keeps_cent_precision_with_large_amounts(spark):
    line_items = [(1, 1e17), (1, 1.005), (-1, 1e17), (None, 5.0), (2, None)]
    purchases_df = events(
        spark, [make_event("purchase", quantity=q, unit_price=p) for q, p in line_items]
    )
    metrics_df = daily_product_metrics(purchases_df, utc_date("ingest_time"))
    assert collect_rows(metrics_df, "purchases", "units_sold", "revenue") == [
        (5, 3, 1.01)
    ]


@pytest.mark.parametrize(
    ("report", "column"),
    [
        (lambda df: daily_product_metrics(df, utc_date("ingest_time")), "revenue"),
        (sales.category_rollup, "revenue"),
        (sales.rolling_product_metrics, "revenue_7d"),
        (sales.revenue_concentration, "revenue"),
        (sales.restate_sales, "published_revenue"),
    ],
)
def test_revenue_includes_amounts_exceeding_decimal_range(spark, report, column):
    purchases = [
        make_event("purchase", quantity=1, unit_price=price)
        for price in (1e26, 5.0, 3e40, -2e40)
    ]
    (revenue,) = set(collect_rows(report(events(spark, purchases)), column))
    assert revenue == pytest.approx((1e40,))
    assert set(collect_rows(report(events(spark, purchases[:2])), column)) == {(1e26,)}


def test_units_sold_overflow_raises(spark):
    purchases_df = events(spark, [make_event("purchase", quantity=2**62)] * 2)
    with pytest.raises(Exception, match="sum of quantities"):
        daily_product_metrics(purchases_df, utc_date("ingest_time")).collect()


@pytest.mark.parametrize("bounds", [(), ("2025-03-02", "2025-03-03")])
def test_republish_clears_in_range_partitions_without_product_events(
    spark, table, bounds
):
    daily_events = [
        make_event(ingest_time=datetime(2025, 3, day, tzinfo=UTC)) for day in (1, 2, 3)
    ]
    publish_event_history(events(spark, daily_events), table)
    publish_event_history(
        events(spark, [daily_events[1] | {"product_id": None}, daily_events[2]]),
        table,
        *bounds,
    )
    assert sorted(collect_rows(table.read(), "reference_date")) == [
        ("2025-03-01",),
        ("2025-03-03",),
    ]


def test_refresh_recomputes_only_stale_days_even_after_failure(
    spark, archive, table, monkeypatch
):
    archive.store(
        make_log_lines_df(spark, [(0, make_event_line()), (DAY, make_event_line())])
    )
    assert refresh_stale_days(archive, table) == ["2025-03-10", "2025-03-11"]
    archive.store(make_log_lines_df(spark, [(DAY, make_event_line())]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(MetricsTable, "publish", lambda *args, **kwargs: 1 / 0)
        refresh_stale_days(archive, table)
    assert refresh_stale_days(archive, table) == ["2025-03-11"]
    assert refresh_stale_days(archive, table) == []
    assert sorted(collect_rows(table.read(), "clicks")) == [(1,), (2,)]
