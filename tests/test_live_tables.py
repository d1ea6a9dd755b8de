"""Test the live tables across micro-batches, restarts and crashes."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    DAY,
    HOUR,
    BASE_TIME,
    assert_same_table,
    time_at,
    collect_row_multiset,
    make_event,
    make_event_batches,
    events,
    fail_after_first_call,
    make_event_line,
    make_log_lines_df,
    collect_rows,
    run_duckdb_sql,
)
from tillstream.jobs.ledger import OrderLedger
from tillstream.plans import live_tables_sql, orders_sql
from tillstream.sources.files import read_folder
from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.tables import SCHEMAS, read_table
from tillstream.streaming import deduplication
from tillstream.streaming.conversions import CONVERSION_SCHEMA, start_conversions
from tillstream.streaming.deadlines import DeliveryDeadlineTracker
from tillstream.streaming.replay import replay, split_evenly
from tillstream.streaming.runner import StreamRunConfig, await_all
from tillstream.streaming.tables import (
    IncrementalDailyMetrics,
    get_shipment_status_table,
    start_shipment_status,
)
from tillstream.streaming.visits import VisitTracker

DEADLINE_SECONDS = 96 * HOUR


@pytest.fixture
def shuffled_batches(spark, awkward_tables):
    """Split the edge-case events into three batches by hash, regardless of time order."""
    events_df = read_table(spark, awkward_tables, "shop_events")
    return [
        events_df.filter(f"pmod(hash(arrival_id), 3) = {bucket}") for bucket in range(3)
    ]


@pytest.fixture
def run(tmp_path):
    return StreamRunConfig(f"{tmp_path}/state")


@pytest.fixture
def crash_after_first_upsert(monkeypatch):
    monkeypatch.setattr(KeyedTable, "upsert", fail_after_first_call(KeyedTable.upsert))


def restart_after_failure(start_job):
    """Wrap ``start_job`` to assert that its first run crashes, then restart it."""
    runs = []

    def start(stream):
        if not runs:
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                await_all(start_job(stream))
        runs.append(start_job(stream))
        return runs[-1]

    return start


def update(order_id, seconds, status):
    return make_event(
        "shipment_update", seconds, order_id=order_id, shipping_status=status
    )


def test_split_evenly_preserves_arrival_order(spark, data_dir):
    events_df = read_table(spark, f"{data_dir}/sf0.001", "shop_events")
    batches = [
        sorted(collect_rows(batch, "ingest_time"))
        for batch in split_evenly(events_df, 4)
    ]
    assert sum(batches, []) == sorted(collect_rows(events_df, "ingest_time"))
    assert len(batches) == 4 and min(map(len, batches)) > events_df.count() / 5


@pytest.mark.usefixtures("crash_after_first_upsert")
def test_shipment_statuses_are_independent_of_batch_order(
    spark, run, awkward_tables, shuffled_batches, tmp_path
):
    table = get_shipment_status_table(spark, f"{tmp_path}/table")
    replay(
        shuffled_batches,
        restart_after_failure(lambda stream: start_shipment_status(stream, table, run)),
    )
    expected = run_duckdb_sql(awkward_tables, live_tables_sql.SHIPMENT_STATUSES)
    assert_same_table(table.read().toArrow(), expected)


@pytest.mark.usefixtures("crash_after_first_upsert")
def test_visits_are_independent_of_batch_order(
    spark, run, awkward_tables, shuffled_batches, tmp_path
):
    tracker = VisitTracker(spark, str(tmp_path))
    replay(
        shuffled_batches,
        restart_after_failure(lambda stream: tracker.start(stream, run)),
    )
    expected = run_duckdb_sql(awkward_tables, live_tables_sql.USER_VISITS)
    assert_same_table(tracker.read().toArrow(), expected)


@pytest.mark.usefixtures("crash_after_first_upsert")
def test_live_metrics_count_lines_forty_days_late_exactly_once(spark, run, tmp_path):
    metrics = IncrementalDailyMetrics(spark, f"{tmp_path}/table")
    purchase_line = make_event_line("purchase", quantity=1, unit_price=0.004)
    batches = [
        make_log_lines_df(spark, [(day * DAY, purchase_line) for day in days])
        for days in ([0, 40], [0, 0])
    ]
    replay(batches, restart_after_failure(lambda stream: metrics.start(stream, run)))
    assert sorted(
        collect_rows(metrics.read(), "reference_date", "purchases", "revenue")
    ) == [
        ("2025-03-10", 3, 0.01),
        ("2025-04-19", 1, 0.0),
    ]


def test_split_evenly_balances_batches_with_tied_ingest_times(spark):
    batches = split_evenly(events(spark, [make_event(ingest_time=BASE_TIME)] * 40), 4)
    ids_by_batch = [
        sorted(n for (n,) in collect_rows(batch, "arrival_id")) for batch in batches
    ]
    assert ids_by_batch == [list(range(start, start + 10)) for start in (0, 10, 20, 30)]


def test_late_event_merges_two_visits(spark, run, tmp_path):
    tracker = VisitTracker(spark, str(tmp_path))
    clicks = [make_event("click", seconds) for seconds in (0, 3600, 5400.001)]
    late_events = [make_event("purchase", 1800, quantity=2, unit_price=1.5)]
    replay(
        make_event_batches(spark, clicks, late_events),
        lambda stream: tracker.start(stream, run),
    )
    assert sorted(collect_rows(tracker.read())) == [
        ("u", time_at(0), time_at(3600), 3, 1, 3.0),
        ("u", time_at(5400.001), time_at(5400.001), 1, 0, 0.0),
    ]


def test_deduplicates_event_ids_across_batches_and_crash(
    spark, run, tmp_path, monkeypatch
):
    failing_append = fail_after_first_call(deduplication.append_batch)
    monkeypatch.setattr(deduplication, "append_batch", failing_append)
    first_batch = [
        make_event(event_id="a", ingest_time=time_at(9)),
        make_event(event_id="a"),
        make_event(event_id=""),
    ]
    second_batch = [
        make_event(event_id="a", ingest_time=time_at(-9)),
        make_event(event_id="A"),
        make_event(event_id=""),
    ]
    output_dir = f"{tmp_path}/events"
    replay(
        make_event_batches(spark, first_batch, second_batch),
        restart_after_failure(
            lambda stream: deduplication.start_deduplication(stream, output_dir, run)
        ),
    )
    deduplicated_df = read_folder(spark, output_dir, SCHEMAS["shop_events"])
    expected = [(arrival_id, "u") for arrival_id in (1, 2, 1001, 1002)]
    assert sorted(collect_rows(deduplicated_df, "arrival_id", "user_id")) == expected


def test_deduplication_scans_batch_once_without_caching(
    spark, run, tmp_path, monkeypatch, capsys
):
    original_append = deduplication.append_batch

    def explain_and_append(df, *args):
        df.explain()
        return original_append(df, *args)

    monkeypatch.setattr(deduplication, "append_batch", explain_and_append)
    replay(
        make_event_batches(
            spark, [make_event(), make_event(), make_event(event_id=None)]
        ),
        lambda stream: deduplication.start_deduplication(
            stream, f"{tmp_path}/events", run
        ),
    )
    plan = capsys.readouterr().out
    assert plan.count("Scan ") == plan.count("Exchange") == 1 and "InMemory" not in plan
    # Duplicates of a hot event ID must not all be shuffled to the same task.
    assert "hashpartitioning(arrival_id" in plan


def test_deduplication_preserves_all_fields_of_edge_case_events(spark, run, tmp_path):
    exact_duplicates = [
        make_event(event_id="twice", arrival_id=-1, ingest_time=BASE_TIME)
    ] * 2
    missing_ids = [
        make_event(event_id=None),
        make_event(event_id=""),
        {"ingest_time": None},
    ] * 2
    tied_times = [
        make_event("purchase", ingest_time=BASE_TIME, quantity=n, unit_price=0.5)
        for n in range(3)
    ]
    null_time_pair = [
        make_event(event_id=" "),
        make_event(event_id=" ", ingest_time=None, event_time=None),
    ]
    batches = make_event_batches(
        spark,
        tied_times + null_time_pair + exact_duplicates + missing_ids,
        [],
        [make_event()],
        missing_ids,
    )
    output_dir = f"{tmp_path}/events"
    replay(
        batches,
        lambda stream: deduplication.start_deduplication(stream, output_dir, run),
    )
    expected_df = batches[0].filter("arrival_id NOT IN (1, 2, 3)").union(batches[3])
    assert collect_row_multiset(
        read_folder(spark, output_dir, SCHEMAS["shop_events"])
    ) == collect_row_multiset(expected_df)


def test_out_of_order_cart_joins_purchase_unless_too_late(spark, run, tmp_path):
    purchases = [make_event("purchase", 100), make_event("purchase", 9000)]
    other_cart = make_event("add_to_cart", 9000, session_id="other")
    carts = [
        make_event("add_to_cart", seconds)
        for seconds in (50, 7199.999, 7200, 9000, 9000.001)
    ]
    replay(
        make_event_batches(spark, [*purchases, other_cart], carts),
        lambda stream: start_conversions(stream, f"{tmp_path}/pairs", run),
    )
    conversions_df = read_folder(spark, f"{tmp_path}/pairs", CONVERSION_SCHEMA)
    assert sorted(collect_rows(conversions_df, "cart_arrival_id", "wait_ms")) == [
        (1002, 1_800_000),
        (1003, 0),
    ]


@pytest.mark.usefixtures("crash_after_first_upsert")
def test_events_at_or_before_epoch_join_exactly_once(spark, run, tmp_path):
    epoch_offset = -BASE_TIME.timestamp()
    first_batch = [
        make_event("add_to_cart", epoch_offset - 1),
        make_event("purchase", epoch_offset),
    ]
    replay(
        make_event_batches(
            spark, first_batch, [make_event("add_to_cart", epoch_offset)]
        ),
        restart_after_failure(
            lambda stream: start_conversions(stream, f"{tmp_path}/pairs", run)
        ),
    )
    conversions_df = read_folder(spark, f"{tmp_path}/pairs", CONVERSION_SCHEMA)
    assert sorted(collect_rows(conversions_df, "cart_arrival_id", "wait_ms")) == [
        (0, 1000),
        (1000, 0),
    ]


@pytest.mark.usefixtures("small_keys_are_hot", "plain_shuffles")
@pytest.mark.parametrize(("carts", "purchases"), [(400, 2), (2, 400), (100, 100)])
def test_hot_session_in_later_batch_is_spread_across_tasks(
    spark, run, tmp_path, carts, purchases
):
    unskewed_batch = [make_event("add_to_cart", session_id="other")]
    skewed_batches = [make_event("add_to_cart")] * carts, [
        make_event("purchase")
    ] * purchases
    output_dir = f"{tmp_path}/pairs"
    replay(
        make_event_batches(spark, unskewed_batch, *skewed_batches),
        lambda stream: start_conversions(stream, output_dir, run),
    )
    conversions_df = read_folder(spark, output_dir, CONVERSION_SCHEMA)
    expected = [
        (1000 + cart, 2000 + purchase)
        for cart in range(carts)
        for purchase in range(purchases)
    ]
    assert (
        sorted(collect_rows(conversions_df, "cart_arrival_id", "purchase_arrival_id"))
        == expected
    )
    rows_per_task = collect_rows(
        conversions_df.groupBy("_metadata.file_name").count(), "count"
    )
    assert max(rows_per_task) < (0.3 * len(expected),)


@pytest.mark.usefixtures("crash_after_first_upsert")
def test_deadlines_survive_restarts_and_alert_once(spark, run, tmp_path):
    purchases = [
        make_event("purchase", 0, order_id=order_id)
        for order_id in ("silent", "slow", "on time")
    ]
    batches = make_event_batches(
        spark,
        [
            *purchases,
            update("slow", 5, "shipped"),
            update("early update", -5, "processing"),
        ],
        [
            make_event("purchase", 0, order_id="early update"),
            update("slow", DEADLINE_SECONDS + 5, "delivered"),
        ],
        [
            update("on time", DEADLINE_SECONDS, "delivered"),
            update("never placed", DEADLINE_SECONDS + 6, "shipped"),
        ],
        [
            make_event("purchase", DEADLINE_SECONDS + 7, order_id="silent"),
            update("x", 3 * DEADLINE_SECONDS, "shipped"),
        ],
    )
    tracker = DeliveryDeadlineTracker(spark, str(tmp_path))
    replay(batches, restart_after_failure(lambda stream: tracker.start(stream, run)))
    assert sorted(collect_rows(tracker.stalled_orders())) == [
        ("early update", time_at(0), time_at(DEADLINE_SECONDS), "processing"),
        ("silent", time_at(0), time_at(DEADLINE_SECONDS), None),
        ("slow", time_at(0), time_at(DEADLINE_SECONDS), "shipped"),
    ]


def test_late_purchase_triggers_alert_with_status_at_deadline(spark, run, tmp_path):
    updates = [update("o", 10, "shipped"), update("o", 5 * DAY, "in_transit")]
    batches = make_event_batches(
        spark, updates, [make_event("purchase", 0, order_id="o")]
    )
    tracker = DeliveryDeadlineTracker(spark, str(tmp_path))
    replay(batches, lambda stream: tracker.start(stream, run))
    assert collect_rows(tracker.stalled_orders()) == [
        ("o", time_at(0), time_at(DEADLINE_SECONDS), "shipped")
    ]


@pytest.mark.usefixtures("crash_after_first_upsert")
def test_crash_while_finalizing_orders_does_not_change_alerts(
    spark, run, awkward_tables, tmp_path
):
    tracker = DeliveryDeadlineTracker(spark, str(tmp_path))
    events_df = read_table(spark, awkward_tables, "shop_events")
    replay(
        [events_df], restart_after_failure(lambda stream: tracker.start(stream, run))
    )
    expected = run_duckdb_sql(awkward_tables, live_tables_sql.STALLED_ORDERS)
    assert_same_table(tracker.stalled_orders().toArrow(), expected)


def test_ledger_merge_is_idempotent_and_order_independent(
    spark, awkward_tables, shuffled_batches, tmp_path
):
    ledger = OrderLedger(spark, str(tmp_path))
    for batch_index in (0, 1, 0, 2, 2):
        ledger.merge(shuffled_batches[batch_index], f"load-{batch_index}")
    assert_same_table(
        ledger.read().toArrow(), run_duckdb_sql(awkward_tables, orders_sql.ORDER_LEDGER)
    )
