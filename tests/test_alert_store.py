import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_table,
    time_at,
    collect_row_multiset,
    make_event,
    events,
    make_df,
    make_event_line,
    collect_rows,
    run_duckdb_sql,
)
from tillstream.jobs.alert_store import upsert_alerts, repair_alert_store
from tillstream.jobs.system import ShopSystem
from tillstream.operators.alert_cells import (
    get_latest_cells,
    get_cells_for_first_keys,
    to_alerts,
    to_cells,
)
from tillstream.operators.trends import ALERT_SCHEMA, trend_alerts, trend_counts
from tillstream.plans.live_trends import live_alert_export_job
from tillstream.plans.live_trends_sql import CELLS_BY_WAVE
from tillstream.sources.cell_store import ParquetCellStore, put_with_retries
from tillstream.sources.tables import SCHEMAS
from tillstream.streaming.runner import StreamRunConfig, await_all
from tillstream.streaming.trends import get_alert_table, start_alert_export

SAMPLE_CELL = ("key", "info:count", b"3")


def make_flaky_put(num_failures, attempts):
    def put(*cell):
        attempts.append(cell)
        if len(attempts) <= num_failures:
            raise ConnectionError("store is down")

    return put


def test_put_is_attempted_three_times_with_backoff(monkeypatch):
    delays, attempts = [], []
    monkeypatch.setattr(time, "sleep", delays.append)
    put_with_retries(make_flaky_put(2, attempts), SAMPLE_CELL)
    assert (attempts, delays) == ([SAMPLE_CELL] * 3, [1, 2])


def test_put_raises_after_third_failure(monkeypatch):
    delays, attempts = [], []
    monkeypatch.setattr(time, "sleep", delays.append)
    with pytest.raises(ConnectionError):
        put_with_retries(make_flaky_put(3, attempts), SAMPLE_CELL)
    assert (len(attempts), delays) == (3, [1, 2])


def test_restart_writes_cells_missed_by_failed_export(spark, tmp_path):
    burst = [make_event("click", second, product_id="é-1") for second in (1, 2, 3)]
    events_df = events(spark, [*burst, make_event("click", 99)])
    events_df.write.parquet(f"{tmp_path}/events")
    store_dir = tmp_path / "store"
    put_log_path = f"{tmp_path}/the put log"
    store_dir.mkdir()

    def run_export(failures_per_count_cell):
        @contextmanager
        def open_writer():
            attempts = Counter()

            def put(row_key, column_name, value):
                attempts[row_key, column_name] += 1
                num_failures = (
                    failures_per_count_cell if column_name == "info:count" else 0
                )
                if attempts[row_key, column_name] <= num_failures:
                    raise ConnectionError("store is down")
                (store_dir / f"{row_key} {column_name}".encode().hex()).write_bytes(
                    value
                )

            yield put

        stream_df = spark.readStream.schema(events_df.schema).parquet(
            f"{tmp_path}/events"
        )
        run_config = StreamRunConfig(f"{tmp_path}/state")
        await_all(
            start_alert_export(
                stream_df, open_writer, put_log_path, run_config, retry_waits=(0, 0)
            )
        )

    with pytest.raises(StreamingQueryException, match="store is down"):
        run_export(failures_per_count_cell=3)
    run_export(failures_per_count_cell=2)

    alerts_df = trend_alerts(trend_counts(events_df))
    assert collect_row_multiset(
        to_alerts(spark.read.parquet(put_log_path))
    ) == collect_row_multiset(alerts_df)
    stored_cells = {
        bytes.fromhex(path.name).decode(): path.read_bytes()
        for path in store_dir.iterdir()
    }
    expected_cells = collect_rows(to_cells(alerts_df))
    assert stored_cells == {
        f"{key} {column}": value.encode() for key, column, value in expected_cells
    }


def test_cells_for_first_keys_are_sorted_in_byte_order(spark):
    keys = ["a-9", "🎁", "a-10", "Ｘ", "B"]
    puts = [
        (n, time_at(0), key, column, "")
        for n, key in enumerate(keys)
        for column in ("y", "x")
    ]
    cells_df = get_cells_for_first_keys(
        make_df(spark, SCHEMAS["alert_puts"], puts), keys=4
    )
    expected = [(key, column) for key in ("B", "a-10", "a-9", "Ｘ") for column in "xy"]
    assert collect_rows(cells_df, "row_key", "column_name") == expected


def test_upsert_is_idempotent(spark, tmp_path):
    table = get_alert_table(spark, str(tmp_path))
    table.upsert(make_df(spark, ALERT_SCHEMA, [("old", None, 9), ("both", "p", 9)]))
    updates_df = make_df(spark, ALERT_SCHEMA, [("both", "p", 3), ("new", "p", 4)])
    assert sorted(
        collect_rows(upsert_alerts(table, updates_df), "row_key", "count", "action")
    ) == [
        ("both", 3, "updated"),
        ("new", 4, "inserted"),
        ("old", 9, "kept"),
    ]
    stored_rows = collect_row_multiset(table.read())
    assert (
        collect_row_multiset(upsert_alerts(table, updates_df).drop("action"))
        == stored_rows
    )


def test_repair_backfills_only_missing_cells_except_count(spark, tmp_path):
    existing_puts = [
        (1, time_at(0), "a-b-20000", "info:product_id", "kept"),
        (2, time_at(0), "odd", "info:count", "4"),
    ]
    puts_df = make_df(spark, SCHEMAS["alert_puts"], existing_puts)
    repair_alert_store(puts_df, f"{tmp_path}/copy")
    cells_df = get_latest_cells(spark.read.parquet(f"{tmp_path}/copy"))
    assert sorted(collect_rows(cells_df, "row_key", "column_name", "cell_value")) == [
        ("a-b-20000", "info:product_id", "kept"),
        ("a-b-20000", "info:window_end", "1970-01-01T00:00:20Z"),
        ("a-b-20000", "info:window_start", "1970-01-01T00:00:00Z"),
        ("odd", "info:count", "4"),
    ]


def test_put_overwrites_existing_cell(spark, tmp_path):
    store = ParquetCellStore(spark, f"{tmp_path}/the cells")
    for cells in (
        [SAMPLE_CELL, ("é", "info:count", b"1")],
        [],
        [(*SAMPLE_CELL[:2], b"4")],
    ):
        with store.writer() as put:
            for cell in cells:
                put(*cell)
    assert dict(collect_rows(store.read(), "row_key", "value")) == {
        "key": "4",
        "é": "1",
    }


def test_streaming_export_writes_cells_as_windows_close(spark, tmp_path):
    system = ShopSystem(spark, f"{tmp_path}/shop")
    rolled_dir = tmp_path / "rolled"
    stop_event = Event()
    rolled_dir.mkdir()

    def roll_log_file(file_number, *seconds):
        (tmp_path / "open").write_text(
            "".join(f"{make_event_line('click', s)}\n" for s in seconds)
        )
        os.utime(tmp_path / "open", (file_number, file_number))
        (tmp_path / "open").rename(rolled_dir / str(file_number))

    def await_alerts(count):
        deadline = time.monotonic() + 120
        while system.cells.read().count() != 4 * count:
            assert time.monotonic() < deadline and not future.done(), (
                future.done() and future.exception()
            )
            time.sleep(0.5)

    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            system.export_from_folders,
            str(rolled_dir),
            system.cells.writer,
            0.2,
            stop=stop_event,
        )
        try:
            roll_log_file(1, 1, 2, 3, 10)
            roll_log_file(2)
            await_alerts(1)
            roll_log_file(3, 99)
            roll_log_file(4)
            await_alerts(4)
        finally:
            stop_event.set()
    assert future.result() is None and spark.streams.active == []


def test_export_writes_cells_incrementally_per_wave(spark, data_dir):
    cells = live_alert_export_job(spark, f"{data_dir}/sf0.01").toArrow()
    assert_same_table(cells, run_duckdb_sql(f"{data_dir}/sf0.01", CELLS_BY_WAVE))
    assert len(collect_row_multiset(cells, "wave")) >= 3
