"""End-to-end CLI tests, from raw input files to command output."""

import os
import re
from pathlib import Path

import pytest

from tests.support import (
    DAY,
    BASE_TIME,
    assert_same_table,
    time_at,
    make_event_line,
    collect_rows,
    run_duckdb_sql,
)
from tillstream import cli
from tillstream.jobs.monitors import MONITORS, MonitorContext
from tillstream.operators.alert_cells import to_alerts
from tillstream.plans import live_tables_sql, live_trends_sql
from tillstream.plans.index import discover_analyses
from tillstream.sources.cell_store import ParquetCellStore
from tillstream.sources.tables import read_table

USER_JOURNEY_LINES = [
    make_event_line("click", 25),
    make_event_line("add_to_cart", 28),
    make_event_line("purchase", 35, quantity=2, unit_price=10.5),
    make_event_line("click", 50, product_id="other"),
]


@pytest.fixture
def run(spark, tmp_path, database, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_, **__: spark)

    def run_command(*args):
        cli.main(
            ["--root", f"{tmp_path}/shop", "--database", database, *map(str, args)]
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def write(path, lines, age=0):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    os.utime(path, (BASE_TIME.timestamp() - age,) * 2)
    return path


def test_pipeline_commands_run_in_sequence(spark, run, tmp_path, database, monkeypatch):
    write(tmp_path / "landing/backlog", USER_JOURNEY_LINES, age=60)
    for i, lines in enumerate([USER_JOURNEY_LINES[:2], USER_JOURNEY_LINES[2:]]):
        write(tmp_path / f"landing/{i}", lines)
        run(
            "ingest",
            tmp_path / "landing",
            "--once",
            "--file-times",
            "--start-time",
            BASE_TIME,
        )
    store = ParquetCellStore(spark, f"{tmp_path}/store")
    monkeypatch.setattr(cli, "own_writer", store.writer, raising=False)
    run("trends", "--once", "--writer", "tillstream.cli:own_writer")
    assert store.read().count() == 8
    assert "|p-1741608040000|p|3|" in run("alerts", "--rows", 1)
    assert "|4|" in run("sql", "SELECT count(*) FROM trend_log")

    assert run("compact", "--date", "2025-03-10").count("/live/") == 2
    assert "|p|c|1|1|1|2|21.0|100.0|2025-03-10|" in run("daily", "--date", "2025-03-10")

    for num_clicks in (5, 3):
        upload_path = write(
            tmp_path / "history.jsonl", [make_event_line()] * num_clicks
        )
        run("backfill", upload_path, "--date", "2025-03-10")
    assert run("refresh") == "2025-03-10\n"
    assert "|p|c|1|21.0|25.0|2025-03-10|" in run("report", "--date", "2025-03-10")
    assert "daily_product_metrics" in run("sql", f"SHOW TABLES IN {database}")


def test_catch_up_is_idempotent(run, tmp_path, database):
    write(tmp_path / "landing/1", USER_JOURNEY_LINES)
    totals_sql = f"""SELECT sum(clicks), (SELECT count(*) FROM trend_alerts)
                 FROM {database}.daily_product_metrics"""
    for _ in range(2):
        run("catch-up", tmp_path / "landing", "--threshold", 2)
        assert "|2|4|" in run("sql", totals_sql)


def test_daily_reads_external_hourly_archive(run, tmp_path):
    write(tmp_path / "raw/2025/03/10/00/events.jsonl", USER_JOURNEY_LINES)
    output = run("daily", "--date", "2025-03-10", "--dated-tree", tmp_path / "raw")
    assert "|p|c|1|1|1|2|21.0|100.0|2025-03-10|" in output


def test_export_from_rolled_folders(spark, run, tmp_path):
    write(tmp_path / "rolled/roll-1", USER_JOURNEY_LINES, age=5)
    write(tmp_path / "rolled/roll-2", USER_JOURNEY_LINES)
    run("export", tmp_path / "rolled", "--once")
    assert ParquetCellStore(spark, f"{tmp_path}/shop/cells").read().count() == 8
    puts_df = read_table(spark, f"{tmp_path}/shop", "alert_puts")
    assert collect_rows(to_alerts(puts_df), "count") == [(3,), (3,)]


def test_history_and_analyze_read_stored_tables(spark, run, tmp_path, awkward_tables):
    run("history", "--tables", awkward_tables, "--first-day", "2025-03-17")
    assert "|hot|" in run("report", "--date", "2025-03-17")
    run(
        "analyze",
        "event_counts",
        "--tables",
        awkward_tables,
        "--output",
        tmp_path / "out",
    )
    assert (
        sum(n for (n,) in collect_rows(spark.read.parquet(f"{tmp_path}/out"), "lines"))
        == 700
    )


def test_loaded_days_feed_ledger_and_active_user_sketches(spark, run, tmp_path):
    tables_dir = tmp_path / "tables"
    purchase_line = make_event_line(
        "purchase", order_id="o", quantity=2, unit_price=10.5
    )
    upload_path = write(
        tmp_path / "history.jsonl", [purchase_line, purchase_line, "not an event"]
    )
    for day in ("2025-03-10", "2025-03-11", "2025-03-10"):
        run("backfill", upload_path, "--date", day, "--hour", 12)
        run("load", "--tables", tables_dir, "--date", day)
        ledger_output = run("ledger", "--tables", tables_dir, "--date", day)
    assert "|o|4|" in ledger_output and "|84.0|" in ledger_output
    assert "|2025-03-11|1|1|1|" in run(
        "active-users", "--tables", tables_dir, "--date", "2025-03-11"
    )

    history_df = read_table(spark, str(tables_dir), "shop_events")
    assert len(set(collect_rows(history_df, "arrival_id"))) == 4
    assert (
        sorted(collect_rows(history_df, "ingest_time"))
        == [(time_at(0),)] * 2 + [(time_at(DAY),)] * 2
    )
    assert "|u|" in run("monitor", "visits", "--tables", tables_dir, "--once")


@pytest.mark.parametrize(
    ("name", "statement"),
    {
        "unique-events": live_tables_sql.DEDUPLICATED_EVENTS,
        "leaderboard": live_trends_sql.LEADERBOARDS,
        "category-trends": live_trends_sql.CATEGORY_TRENDS,
        "conversions": live_tables_sql.CART_CONVERSIONS,
        "visits": live_tables_sql.USER_VISITS,
        "shipments": live_tables_sql.SHIPMENT_STATUSES,
        "stalled-orders": live_tables_sql.STALLED_ORDERS,
    }.items(),
    ids=lambda value: value if value in MONITORS else "sql",
)
def test_monitor_output_matches_reference_sql(
    spark, run, tmp_path, awkward_tables, name, statement
):
    run("monitor", name, "--tables", awkward_tables, "--once")
    context = MonitorContext(
        spark, awkward_tables, f"{tmp_path}/shop/monitors/{name}", period_seconds=None
    )
    expected = run_duckdb_sql(awkward_tables, statement)
    assert_same_table(
        MONITORS[name].read(context).select(expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize(
    "words", [("daily", "--date", "today"), ("analyze", "nothing", "--tables", ".")]
)
def test_invalid_arguments_exit_with_usage(run, words):
    with pytest.raises(SystemExit):
        run(*words)


def test_every_analysis_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs/analyses.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE)) == set(
        discover_analyses()
    )
