"""Run the shop's ingest, trend and metrics jobs, and query their output."""

import argparse
import logging
import pkgutil
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tillstream.dates import checked_day, yesterday
from tillstream.functions.clock import is_ingested_between
from tillstream.jobs.active_users import ActiveUserSketchStore
from tillstream.jobs.daily_metrics import (
    PREVIEW_ROWS,
    publish_event_history,
    refresh_stale_days,
    run_daily_metrics,
)
from tillstream.jobs.erasure import erase_shoppers
from tillstream.jobs.event_history import load_event_history
from tillstream.jobs.ledger import OrderLedger
from tillstream.jobs.monitors import MONITORS, MonitorContext
from tillstream.jobs.system import POLL_SECONDS, ShopSystem
from tillstream.operators.trends import DEFAULT_TRENDS, TrendSettings
from tillstream.plans.index import discover_analyses
from tillstream.session import build_session
from tillstream.sources.archive import (
    DEFAULT_FILE_BYTES,
    ExternalHourlyArchive,
    read_uploads,
)
from tillstream.sources.tables import read_table
from tillstream.sources.warehouse import DEFAULT_DATABASE
from tillstream.streaming.ingest import (
    ARCHIVE_ROLL_SECONDS,
    HANDOFF_ROLL_SECONDS,
    filter_since_first_start,
    with_ingest_time,
    stream_lines,
)
from tillstream.streaming.runner import TRIGGER_AVAILABLE_NOW, await_all


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    spark = build_session(f"tillstream {args.command}", hive_catalog=args.hive)
    args.run(ShopSystem(spark, args.root, args.database), args)


def _ingest(system: ShopSystem, args: Namespace) -> None:
    """Stream incoming lines to the hourly archive and the hand-off folder."""
    roll_intervals = (
        (TRIGGER_AVAILABLE_NOW,) * 2
        if args.once
        else (args.archive_roll, args.handoff_roll)
    )
    await_all(*system.start_ingest(_read_landing_stream(system, args), *roll_intervals))


def _trends(system: ShopSystem, args: Namespace) -> None:
    """Generate trend alerts from the hand-off folder."""
    trigger_interval = TRIGGER_AVAILABLE_NOW if args.once else args.poll
    await_all(
        system.start_trends(_build_trend_settings(args), trigger_interval, args.writer)
    )


def _daily(system: ShopSystem, args: Namespace) -> None:
    """Publish product metrics for one day of the archive."""
    archive = (
        ExternalHourlyArchive(system.spark, args.dated_tree)
        if args.dated_tree
        else system.archive
    )
    run_daily_metrics(archive, system.metrics, args.date, args.rows)


def _catch_up(system: ShopSystem, args: Namespace) -> None:
    """Ingest the backlog, generate its alerts and publish metrics for the changed days."""
    system.catch_up(
        _read_landing_stream(system, args), args.days, _build_trend_settings(args)
    )


def _export(system: ShopSystem, args: Namespace) -> None:
    """Generate alerts from completed files in rolled folders and write them to a cell store."""
    trigger_interval = TRIGGER_AVAILABLE_NOW if args.once else args.poll
    writer = args.writer or system.cells.writer
    system.export_from_folders(
        args.rolled, writer, trigger_interval, _build_trend_settings(args)
    )


def _refresh(system: ShopSystem, args: Namespace) -> None:
    """Publish the days whose archive has changed since the last refresh, and print them."""
    for day in refresh_stale_days(system.archive, system.metrics):
        print(day)


def _erase(system: ShopSystem, args: Namespace) -> None:
    """Delete the archived lines of users who requested erasure, and print the count."""
    print(erase_shoppers(system.archive, system.spark.read.parquet(args.requests)))


def _backfill(system: ShopSystem, args: Namespace) -> None:
    """Backfill one archive hour from files, replacing earlier uploads with the same names."""
    uploads_df = read_uploads(
        system.spark, args.files, args.date, args.hour, load_id=time.time_ns()
    )
    system.archive.backfill(uploads_df)


def _compact(system: ShopSystem, args: Namespace) -> None:
    """Compact the small files of one archive day, and print the superseded folders."""
    system.archive.compact([args.date], args.file_bytes)
    superseded = (
        system.archive.superseded_folders(args.date)
        + system.alerts.superseded_folders()
    )
    for folder in superseded:
        print(folder)


def _load(system: ShopSystem, args: Namespace) -> None:
    """Parse one archive day into the event history table, overwriting any earlier load of it."""
    load_event_history(system.archive, args.tables, [args.date])


def _ledger(system: ShopSystem, args: Namespace) -> None:
    """Merge one complete day of event history into the order ledger, unless already merged."""
    events_df = read_table(system.spark, args.tables, "shop_events")
    ledger = OrderLedger(system.spark, f"{args.root}/ledger")
    ledger.merge(
        events_df.filter(is_ingested_between(args.date, args.date)), load_name=args.date
    )
    ledger.read().show(args.rows, truncate=False)


def _active_users(system: ShopSystem, args: Namespace) -> None:
    """Merge one day of event history into the stored HLL sketches, and show active user counts."""
    events_df = read_table(system.spark, args.tables, "shop_events")
    sketch_store = ActiveUserSketchStore(system.spark, f"{args.root}/active_users")
    sketch_store.add(events_df.filter(is_ingested_between(args.date, args.date)))
    sketch_store.read().orderBy("day", ascending=False).show(args.rows)


def _monitor(system: ShopSystem, args: Namespace) -> None:
    """Run a streaming monitor on the event history; with --once, show its results."""
    trigger_interval = TRIGGER_AVAILABLE_NOW if args.once else args.poll
    context = MonitorContext(
        system.spark, args.tables, f"{args.root}/monitors/{args.name}", trigger_interval
    )
    await_all(MONITORS[args.name].start(context))
    MONITORS[args.name].read(context).show(args.rows, truncate=False)


def _history(system: ShopSystem, args: Namespace) -> None:
    """Publish product metrics from the event history table."""
    events_df = read_table(system.spark, args.tables, "shop_events")
    publish_event_history(events_df, system.metrics, args.first_day, args.last_day)


def _report(system: ShopSystem, args: Namespace) -> None:
    """Show the revenue report for one published day."""
    system.metrics.register()
    system.metrics.revenue_report(args.date).show(args.rows, truncate=False)


def _alerts(system: ShopSystem, args: Namespace) -> None:
    """Show the first alerts, ordered by row key."""
    system.alerts.read().orderBy("row_key").show(args.rows, truncate=False)


def _sql(system: ShopSystem, args: Namespace) -> None:
    """Run SQL on the metrics table and the views trend_alerts and trend_log."""
    for statement in args.statements:
        system.sql(statement).show(args.rows, truncate=False)


def _analyze(system: ShopSystem, args: Namespace) -> None:
    """Run a built-in analysis on the stored tables."""
    result_df = discover_analyses()[args.analysis](system.spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _read_landing_stream(system: ShopSystem, args: Namespace) -> DataFrame:
    lines_df = stream_lines(
        system.spark, args.landing, args.pattern, args.max_batch_bytes
    )
    if args.start_time:
        lines_df = filter_since_first_start(
            lines_df, args.start_time, system.ingest_checkpoint
        )
    return lines_df if args.file_times else with_ingest_time(lines_df)


def _build_trend_settings(args: Namespace) -> TrendSettings:
    return TrendSettings(
        args.window, args.slide, args.delay, args.threshold, args.max_lead
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _resolve_callable(name: str) -> Callable:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _add_landing_options(parser: ArgumentParser) -> None:
    parser.add_argument("landing", help="folder in which files of JSON lines appear")
    parser.add_argument("--pattern", default="*", help="names of finished files")
    parser.add_argument(
        "--start-time",
        type=_parse_timestamp,
        help="skip older files: ISO time or 'now'",
    )
    parser.add_argument(
        "--max-batch-bytes", type=int, help="read at most this much per batch"
    )
    parser.add_argument(
        "--file-times",
        action="store_true",
        help="archive by each file's time, not by the clock",
    )


def _add_trend_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--window", type=int, default=DEFAULT_TRENDS.window_seconds, help="seconds"
    )
    parser.add_argument(
        "--slide", type=int, default=DEFAULT_TRENDS.slide_seconds, help="seconds"
    )
    parser.add_argument(
        "--delay", type=int, default=DEFAULT_TRENDS.delay_seconds, help="seconds"
    )
    parser.add_argument(
        "--threshold", type=int, default=DEFAULT_TRENDS.threshold, help="events"
    )
    parser.add_argument(
        "--max-lead", type=int, help="skip events this many seconds in the future"
    )


def _add_alert_options(parser: ArgumentParser) -> None:
    parser.add_argument("--poll", type=float, default=POLL_SECONDS, help="seconds")
    parser.add_argument(
        "--writer", type=_resolve_callable, help="module:function that stores cells"
    )


def _add_once_option(parser: ArgumentParser) -> None:
    parser.add_argument("--once", action="store_true", help="stop when caught up")


def _add_date_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--date", type=checked_day, default=yesterday(), help="YYYY-MM-DD in UTC"
    )


def _add_rows_option(parser: ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=PREVIEW_ROWS, help="rows to show")


def _add_tables_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tables", required=True, help="folder of the stored Parquet tables"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillstream", description=__doc__)
    parser.add_argument(
        "--root", required=True, help="shared folder for all that the jobs store"
    )
    parser.add_argument(
        "--database", default=DEFAULT_DATABASE, help="database of the metrics"
    )
    parser.add_argument(
        "--hive", action="store_true", help="use the cluster's Hive metastore"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_adders: Callable
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        command_parser.set_defaults(run=handler)
        for add_options in option_adders:
            add_options(command_parser)
        return command_parser

    subparser = add_command("ingest", _ingest, _add_landing_options, _add_once_option)
    subparser.add_argument(
        "--archive-roll", type=float, default=ARCHIVE_ROLL_SECONDS, help="seconds"
    )
    subparser.add_argument(
        "--handoff-roll", type=float, default=HANDOFF_ROLL_SECONDS, help="seconds"
    )

    add_command(
        "trends", _trends, _add_trend_options, _add_once_option, _add_alert_options
    )

    subparser = add_command("daily", _daily, _add_date_option, _add_rows_option)
    subparser.add_argument(
        "--dated-tree", help="read this YYYY/MM/DD/HH/*.jsonl archive instead"
    )

    subparser = add_command(
        "catch-up", _catch_up, _add_landing_options, _add_trend_options
    )
    subparser.add_argument(
        "--days", type=checked_day, nargs="+", help="publish only these"
    )

    subparser = add_command(
        "export", _export, _add_trend_options, _add_once_option, _add_alert_options
    )
    subparser.add_argument(
        "rolled", help="folder under which collectors roll their files"
    )

    add_command("refresh", _refresh)
    add_command("erase", _erase).add_argument(
        "requests", help="Parquet table with a column user_id"
    )

    subparser = add_command("backfill", _backfill, _add_date_option)
    subparser.add_argument(
        "files", nargs="+", help="files of JSON lines, or folders of them"
    )
    subparser.add_argument(
        "--hour", type=int, choices=range(24), default=0, metavar="0..23", help="UTC"
    )

    subparser = add_command("compact", _compact, _add_date_option)
    subparser.add_argument(
        "--file-bytes", type=int, default=DEFAULT_FILE_BYTES, help="size to aim for"
    )

    add_command("load", _load, _add_tables_option, _add_date_option)
    add_command(
        "ledger", _ledger, _add_tables_option, _add_date_option, _add_rows_option
    )
    add_command(
        "active-users",
        _active_users,
        _add_tables_option,
        _add_date_option,
        _add_rows_option,
    )

    subparser = add_command(
        "monitor", _monitor, _add_tables_option, _add_once_option, _add_rows_option
    )
    subparser.add_argument("name", choices=MONITORS)
    subparser.add_argument("--poll", type=float, default=60, help="seconds")

    subparser = add_command("history", _history, _add_tables_option)
    subparser.add_argument("--first-day", type=checked_day, help="YYYY-MM-DD")
    subparser.add_argument("--last-day", type=checked_day, help="YYYY-MM-DD")

    add_command("report", _report, _add_date_option, _add_rows_option)
    add_command("alerts", _alerts, _add_rows_option).set_defaults(rows=10)
    add_command("sql", _sql, _add_rows_option).add_argument("statements", nargs="+")

    subparser = add_command("analyze", _analyze, _add_tables_option, _add_rows_option)
    subparser.add_argument(
        "analysis",
        choices=discover_analyses(),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    subparser.add_argument(
        "--output", help="write all rows to this new Parquet folder instead"
    )
    return parser
