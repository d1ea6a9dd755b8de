import os
import re

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    DAY,
    BASE_TIME,
    time_at,
    collect_row_multiset,
    list_data_files,
    make_event,
    make_event_batches,
    events,
    fail_after_first_call,
    make_event_line,
    collect_rows,
    run_duckdb_sql,
)
from tillstream.jobs.system import ShopSystem
from tillstream.operators.lateness import (
    attribute_dropped_interactions,
    compute_alert_latency,
    replay_trends,
)
from tillstream.operators.trends import (
    TrendSettings,
    decode_interactions,
    filter_interactions,
    trend_alerts,
    trend_counts,
)
from tillstream.plans.common_sql import INTERACTIONS, is_window_closed
from tillstream.plans.live_trends import stream_trends_with_late_events
from tillstream.plans.trends_sql import ON_TIME_AND_LATE_COUNTS
from tillstream.sources.files import read_folder
from tillstream.sources.keyed_table import KeyedTable
from tillstream.streaming.ingest import stream_lines
from tillstream.streaming.replay import replay
from tillstream.streaming.runner import (
    TRIGGER_AVAILABLE_NOW,
    StreamRunConfig,
    await_all,
)
from tillstream.streaming.trends import TREND_LOG_SCHEMA, start_trend_log

# Counts by window end, excluding late events, for clicks at seconds 1, 31, 2, 12 (arrival order).
ON_TIME_COUNTS = {5: 1, 10: 1, 15: 1, 20: 1, 30: 1, 35: 1, 40: 1, 45: 1, 50: 1}


def collect_by_window_end(trends_df, column="count"):
    return {
        (end - BASE_TIME).total_seconds(): n
        for end, n in collect_rows(trends_df, "window_end", column)
    }


@pytest.fixture
def system(spark, tmp_path):
    (tmp_path / "handoff").mkdir()
    funnel_lines = [
        make_event_line("click", 25),
        make_event_line("add_to_cart", 28),
        make_event_line("purchase", 35),
    ]
    (tmp_path / "handoff/1").write_text(
        "\n".join([*funnel_lines, make_event_line("shipment_update", 90)])
    )
    return ShopSystem(spark, str(tmp_path))


def test_window_end_is_exclusive_and_used_in_alert_key(spark):
    funnel_events = [
        make_event("click", 25),
        make_event("add_to_cart", 28),
        make_event("purchase", 35),
    ]
    ignored_events = [
        make_event("CLICK", 25),
        make_event("click", 25, event_id=None),
        make_event("shipment_update", 25),
    ]
    trends_df = trend_counts(
        filter_interactions(events(spark, funnel_events + ignored_events))
    )
    assert collect_by_window_end(trends_df) == {
        30: 2,
        35: 2,
        40: 3,
        45: 3,
        50: 1,
        55: 1,
    }
    row_keys = sorted(collect_rows(trend_alerts(trends_df), "row_key"))
    assert row_keys == [("p-1741608040000",), ("p-1741608045000",)]


@pytest.mark.parametrize(
    "wrong", [{"slide_seconds": 0}, {"window_seconds": 4}, {"threshold": 0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        TrendSettings(**wrong)


def test_late_event_is_counted_in_open_windows(spark):
    replayed_df = replay_trends(
        events(spark, [make_event("click", second) for second in (1, 31, 2, 12)])
    )
    assert collect_by_window_end(replayed_df.filter("count > 0")) == ON_TIME_COUNTS
    missed_counts = collect_by_window_end(replayed_df.filter("missed > 0"), "missed")
    assert missed_counts == {5: 1, 10: 1, 15: 2, 20: 2, 25: 1}


def test_restart_does_not_reopen_closed_windows(spark, tmp_path):
    batches = [
        [make_event("click", second) for second in batch]
        for batch in ([1, 31], [2, 12, 99])
    ]
    log_path = f"{tmp_path}/log"
    run_config = StreamRunConfig(f"{tmp_path}/state")
    replay(
        make_event_batches(spark, *batches),
        lambda stream_df: start_trend_log(stream_df, log_path, run_config),
    )
    assert (
        collect_by_window_end(read_folder(spark, log_path, TREND_LOG_SCHEMA))
        == ON_TIME_COUNTS
    )


def test_consecutive_micro_batches_drop_same_late_events(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for batch_number, batch in enumerate(([1, 31], [2, 12, 99]), 1):
        path = tmp_path / f"in/{batch_number}"
        path.write_text("\n".join(make_event_line("click", second) for second in batch))
        os.utime(path, (batch_number, batch_number))
    stream_df = decode_interactions(
        stream_lines(spark, f"{tmp_path}/in", max_batch_bytes=1)
    )
    log_path = f"{tmp_path}/log"
    run_config = StreamRunConfig(f"{tmp_path}/state")
    await_all(start_trend_log(stream_df, log_path, run_config))
    assert (
        collect_by_window_end(read_folder(spark, log_path, TREND_LOG_SCHEMA))
        == ON_TIME_COUNTS
    )


def test_max_lead_prevents_future_events_from_advancing_watermark(spark, tmp_path):
    century_seconds = 36_500 * DAY
    batches = [
        [make_event("click", 1), make_event("click", century_seconds)],
        [make_event("click", 2)],
    ]
    log_path = f"{tmp_path}/log"
    run_config = StreamRunConfig(f"{tmp_path}/state")
    settings = TrendSettings(max_lead_seconds=60)
    replay(
        make_event_batches(spark, *batches, [make_event("click", 15)]),
        lambda stream_df: start_trend_log(stream_df, log_path, run_config, settings),
    )
    assert collect_by_window_end(read_folder(spark, log_path, TREND_LOG_SCHEMA)) == {
        5: 2,
        10: 2,
    }


def test_only_interactions_advance_watermark_and_reruns_are_idempotent(
    system, tmp_path
):
    await_all(system.start_trends(poll_seconds=TRIGGER_AVAILABLE_NOW))
    assert collect_rows(system.alerts.read()) == []
    assert collect_rows(system.trend_log(), "line") == [
        (
            '{"product_id":"p","count":2,'
            '"window_start":"2025-03-10T12:00:10Z","window_end":"2025-03-10T12:00:30Z"}',
        )
    ]

    (tmp_path / "handoff/2").write_text(
        make_event_line("click", 50, product_id="other")
    )
    await_all(system.start_trends(poll_seconds=TRIGGER_AVAILABLE_NOW))
    assert collect_by_window_end(system.alerts.read()) == {40: 3, 45: 3}

    alerts_before_rerun = collect_row_multiset(system.alerts.read())
    system.trend_checkpoint = f"{tmp_path}/without-saved-progress"
    await_all(system.start_trends(poll_seconds=TRIGGER_AVAILABLE_NOW))
    assert collect_row_multiset(system.alerts.read()) == alerts_before_rerun


def test_crash_after_upsert_does_not_create_duplicates(system, monkeypatch):
    monkeypatch.setattr(KeyedTable, "upsert", fail_after_first_call(KeyedTable.upsert))
    settings = TrendSettings(
        window_seconds=10, slide_seconds=10, delay_seconds=0, threshold=2
    )
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        await_all(system.start_trends(settings, TRIGGER_AVAILABLE_NOW))
    await_all(system.start_trends(settings, TRIGGER_AVAILABLE_NOW))
    assert (
        collect_rows(system.alerts.read(), "count")
        == collect_rows(system.trend_log(), "count")
        == [(2,)]
    )


def test_trend_log_read_prunes_non_alerting_partitions(
    system, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        KeyedTable, "upsert", lambda _, alerts_df: alerts_df.explain("formatted")
    )
    (tmp_path / "handoff/2").write_text(make_event_line("click", 90))
    await_all(system.start_trends(poll_seconds=TRIGGER_AVAILABLE_NOW))
    assert re.search(r"PartitionFilters: \[.*alerting#", capsys.readouterr().out)
    (alerting_partition,) = tmp_path.glob("trend_log/*/alerting=true")
    assert collect_by_window_end(
        system.spark.read.parquet(str(alerting_partition))
    ) == {40: 3, 45: 3}
    assert collect_by_window_end(system.trend_log()) == {
        30: 2,
        35: 2,
        40: 3,
        45: 3,
        50: 1,
        55: 1,
    }


def test_trend_log_skips_invalid_lines_and_includes_counts_below_threshold(
    spark, tmp_path
):
    # These malformed and incomplete lines are synthetic test data.
    invalid_lines = [
        "",
        '{"cut',
        make_event_line(product_id=None),
        make_event_line(event_id=None),
        make_event_line(event_time=None),
    ]
    mixed_lines = (
        [*invalid_lines, make_event_line(product_id="")] * 3
        + [make_event_line()] * 2
        + [make_event_line("click", 10)]
    )
    (tmp_path / "handoff").mkdir()
    system = ShopSystem(spark, str(tmp_path))
    for file_index, content in enumerate(
        ["\n".join(invalid_lines), "\n".join(mixed_lines)]
    ):
        (tmp_path / f"handoff/{file_index}").write_text(content)
        await_all(system.start_trends(poll_seconds=TRIGGER_AVAILABLE_NOW))
    assert sorted(collect_rows(system.trend_log(), "product_id", "count")) == [
        ("", 3),
        ("p", 2),
    ]
    assert collect_rows(system.alerts.read()) == [
        ("-1741608005000", "", 3, time_at(-15), time_at(5))
    ]
    # Micro-batches without alerts do not commit a new table version.
    assert len(list_data_files(f"{system.alerts.path}/_commits")) == 1


def test_streaming_counts_are_between_on_time_and_total_counts(spark, awkward_tables):
    closed_windows_sql = f"SELECT * FROM ({ON_TIME_AND_LATE_COUNTS}) WHERE {is_window_closed(INTERACTIONS)}"
    bounds = collect_rows(
        run_duckdb_sql(awkward_tables, closed_windows_sql),
        "product_id",
        "window_end",
        "count",
        "missed",
    )
    emitted_rows = collect_rows(stream_trends_with_late_events(spark, awkward_tables))
    counts = {
        (product_id, window_end): count
        for product_id, count, _, window_end in emitted_rows
    }
    assert len(counts) == len(emitted_rows) and min(counts.values()) > 0
    for product_id, window_end, on_time_count, late_count in bounds:
        assert (
            on_time_count
            <= counts.pop((product_id, window_end), 0)
            <= on_time_count + late_count
        )
    assert not counts


def test_alert_latency_is_only_computed_for_emitted_alerts(spark):
    def collect_latencies(*seconds):
        return sorted(
            collect_rows(
                compute_alert_latency(
                    events(spark, [make_event("click", s) for s in seconds])
                )
            )
        )

    assert collect_latencies(1, 31, 2, 3) == []
    assert collect_latencies(1, 2, 3, 21) == [
        (time_at(5), 1, time_at(3), -2000),
        (time_at(10), 1, time_at(3), -7000),
        (time_at(15), 1, time_at(3), -12_000),
        (time_at(20), 1, None, None),
    ]


def test_dropped_event_is_attributed_to_first_arrival_with_max_event_time(spark):
    clicks_df = events(
        spark, [make_event("click", second) for second in (25, 25, 4, 5, 90, 6)]
    )
    assert sorted(
        collect_rows(attribute_dropped_interactions(clicks_df), "arrival_id", "blamed")
    ) == [(2, 0), (5, 4)]


def test_stream_keeps_windows_ending_before_epoch(spark, tmp_path):
    epoch_offset = -BASE_TIME.timestamp()
    click_batches = make_event_batches(
        spark, [make_event("click", epoch_offset - 9), make_event("click", 0)]
    )
    log_path = f"{tmp_path}/log"
    run_config = StreamRunConfig(f"{tmp_path}/state")
    replay(
        click_batches,
        lambda stream_df: start_trend_log(stream_df, log_path, run_config),
    )
    counts = collect_by_window_end(read_folder(spark, log_path, TREND_LOG_SCHEMA))
    assert counts == {epoch_offset + end: 1 for end in (-5, 0, 5, 10)}
