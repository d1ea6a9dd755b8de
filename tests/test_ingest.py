import os
import time
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    HOUR,
    time_at,
    collect_row_multiset,
    fail_after_first_call,
    make_df,
    make_log_lines_df,
    collect_rows,
)
from tillstream.sources.archive import RawArchive
from tillstream.sources.files import read_lines
from tillstream.sources.handoff import (
    deliver_finished_files,
    read_ready,
    read_rolled_folders,
)
from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.tables import SCHEMAS
from tillstream.streaming.ingest import (
    filter_since_first_start,
    start_fanout,
    start_handoff,
    stream_lines,
)
from tillstream.streaming.replay import replay
from tillstream.streaming.runner import (
    TRIGGER_AVAILABLE_NOW,
    StreamRunConfig,
    await_all,
)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def start_test_fanout(spark, root, roll_seconds=TRIGGER_AVAILABLE_NOW):
    lines_df = stream_lines(spark, f"{root}/landing", "*.jsonl")
    archive = RawArchive(spark, f"{root}/archive")
    handoff_dir = f"{root}/handoff"
    checkpoint_dir = f"{root}/state"
    return start_fanout(
        lines_df, archive, handoff_dir, checkpoint_dir, roll_seconds, roll_seconds
    )


def read_sink_lines(spark, root):
    archived_df = RawArchive(spark, f"{root}/archive").read()
    return [
        collect_row_multiset(df, "line")
        for df in (archived_df, read_lines(spark, f"{root}/handoff"))
    ]


def test_ingest_is_exactly_once_on_crash_after_write(
    spark, tmp_path, landing, monkeypatch
):
    monkeypatch.setattr(
        RawArchive, "write_rolls", fail_after_first_call(RawArchive.write_rolls)
    )
    (landing / "1.jsonl").write_text("a\n\na\n")
    (landing / "2.jsonl.tmp").write_text("still open")
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        await_all(*start_test_fanout(spark, tmp_path))
    assert spark.streams.active == []

    (landing / "3.jsonl").write_text("b\n")
    await_all(*start_test_fanout(spark, tmp_path))
    await_all(*start_test_fanout(spark, tmp_path))
    assert (
        read_sink_lines(spark, tmp_path)
        == [Counter({("a",): 2, ("",): 1, ("b",): 1})] * 2
    )


def test_running_ingest_picks_up_new_files(spark, tmp_path, landing):
    queries = start_test_fanout(spark, tmp_path, roll_seconds=0.2)
    try:
        for name in "ab":
            (landing / "open").write_text(f"{name}\n")
            (landing / "open").rename(landing / f"{name}.jsonl")
            time.sleep(0.5)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert read_sink_lines(spark, tmp_path) == [Counter([("a",), ("b",)])] * 2


def test_restart_keeps_original_start_time(spark, tmp_path):
    start_times = iter([time_at(10), time_at(HOUR)])

    def start_query(lines_df):
        filtered_df = filter_since_first_start(
            lines_df, next(start_times), f"{tmp_path}/state"
        ).select("line")
        return start_handoff(
            filtered_df, f"{tmp_path}/out", StreamRunConfig(f"{tmp_path}/state")
        )

    batches = [
        [(9.999999, "backlog"), (10, "first")],
        [(5, "backlog"), (20, "while down")],
    ]
    replay([make_log_lines_df(spark, batch) for batch in batches], start_query)
    assert sorted(collect_rows(read_lines(spark, f"{tmp_path}/out"))) == [
        ("first",),
        ("while down",),
    ]


def test_file_is_delivered_exactly_once_after_newer_file_appears(spark, tmp_path):
    def deliver_and_read(files):
        deliver_finished_files(
            make_df(spark, SCHEMAS["handoff_files"], files), str(tmp_path)
        )
        return sorted(
            line for (line,) in collect_rows(read_ready(spark, str(tmp_path)), "line")
        )

    oldest_file = (1, "f", "z", time_at(0), "a\n\n")
    assert deliver_and_read([oldest_file, (2, "f", "y", time_at(5), "half")]) == [
        "",
        "a",
    ]
    updated_files = [
        oldest_file,
        (2, "f", "y", time_at(6), "half done"),
        (3, "f", "x", time_at(6), ""),
    ]
    assert (
        deliver_and_read(updated_files)
        == deliver_and_read(updated_files)
        == ["", "a", "half done"]
    )


def test_rolled_files_on_disk_are_ordered_by_modification_time(spark, tmp_path):
    file_ages = {
        "one/roll-9": 20,
        "one/roll-10": 20,
        "one/roll-11": 30,
        "two/roll-1": 50,
    }
    now = int(time.time())
    for name, age in file_ages.items():
        path = tmp_path / "rolled" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"é {name}\n", encoding="utf-8")
        os.utime(path, (now - age, now - age))
    deliver_finished_files(
        read_rolled_folders(spark, f"{tmp_path}/rolled"), f"{tmp_path}/ready"
    )
    delivered = collect_rows(read_ready(spark, f"{tmp_path}/ready"), "line")
    assert sorted(delivered) == [("é one/roll-11",), ("é one/roll-9",)]


def test_empty_latest_file_triggers_delivery_of_previous_files_despite_crash(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "rolled/a [b]").mkdir(parents=True)
    for mtime, content in enumerate(["last\r\nlines", "", ""], 1):
        path = tmp_path / f"rolled/a [b]/roll+{mtime}"
        path.write_text(content)
        os.utime(path, (mtime, mtime))
    files_df = read_rolled_folders(spark, f"{tmp_path}/rolled")
    ready_dir = f"{tmp_path}/ready"
    monkeypatch.setattr(KeyedTable, "upsert", fail_after_first_call(KeyedTable.upsert))
    with pytest.raises(ConnectionError):
        deliver_finished_files(files_df, ready_dir)
    deliver_finished_files(files_df, ready_dir)
    delivered = collect_rows(read_ready(spark, ready_dir), "file_name", "line")
    assert delivered == [("roll+1", "last\r"), ("roll+1", "lines")]
