import shutil
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, minute, raise_error

from tests.support import (
    HOUR,
    assert_same_table,
    time_at,
    collect_row_multiset,
    get_bytes_read,
    list_data_files,
    fail_after_first_call,
    make_df,
    make_event_line,
    make_log_lines_df,
    collect_rows,
    run_duckdb_sql,
)
from tillstream.jobs.erasure import erase_shoppers
from tillstream.jobs.event_history import load_event_history
from tillstream.plans.ingest import archive_compaction
from tillstream.plans.ingest_sql import HOURLY_ARCHIVE_SUMMARY
from tillstream.sources.archive import ExternalHourlyArchive, RawArchive, read_uploads
from tillstream.sources.tables import read_table


@pytest.fixture
def archive(spark, tmp_path):
    return RawArchive(spark, str(tmp_path))


def make_uploads_df(spark, rows):
    schema = "load_id BIGINT, archive_hour INT, file_name STRING, line STRING, archive_date DATE"
    return make_df(spark, schema, [(*row, date(2025, 3, 10)) for row in rows])


def test_store_partitions_by_utc_ingest_hour_and_preserves_lines(spark, archive):
    lines = [(0, ""), (0, ""), (12 * HOUR - 1e-6, " é\t"), (12 * HOUR, "x")]
    archive.store(make_log_lines_df(spark, lines))
    assert archive.days() == ["2025-03-10", "2025-03-11"]
    assert sorted(
        collect_rows(archive.read(), "archive_date", "archive_hour", "line")
    ) == [
        ("2025-03-10", "12", ""),
        ("2025-03-10", "12", ""),
        ("2025-03-10", "23", " é\t"),
        ("2025-03-11", "00", "x"),
    ]
    assert all(
        "2025-03-11" in path for path in archive.read(["2025-03-11"]).inputFiles()
    )
    assert (
        collect_rows(archive.read(["2025-03-12"]))
        == collect_rows(archive.read([]))
        == []
    )


def test_backfill_overwrites_only_the_matching_file(spark, archive):
    archive.store(make_log_lines_df(spark, [(0, "live")]))
    initial_df = make_uploads_df(
        spark, [(1, 12, "a", "old")] * 2 + [(2, 12, "b", "b"), (3, 0, "a", "a0")]
    )
    archive.backfill(initial_df)
    archive.backfill(make_uploads_df(spark, [(4, 12, "a", "new")]))
    expected = Counter(
        [("12", None, "live"), ("12", "a", "new"), ("12", "b", "b"), ("00", "a", "a0")]
    )
    assert (
        collect_row_multiset(archive.read(), "archive_hour", "file_name", "line")
        == expected
    )

    archive.backfill(initial_df)
    assert (
        collect_row_multiset(archive.read(), "archive_hour", "file_name", "line")
        == expected
    )


def test_failed_backfill_keeps_existing_file_and_can_be_retried(spark, archive):
    archive.backfill(make_uploads_df(spark, [(1, 0, "a", "old")]))
    replacement_df = make_uploads_df(spark, [(2, 0, "a", "new")])
    with pytest.raises(Exception, match="disk full"):
        archive.backfill(
            replacement_df.withColumn("line", raise_error("disk full").cast("string"))
        )
    assert collect_rows(archive.read(), "line") == [("old",)]
    archive.backfill(replacement_df)
    assert collect_rows(archive.read(), "line") == [("new",)]


def test_compaction_preserves_all_lines_including_later_rolls(spark, archive, tmp_path):
    lines = [(second, f"line {second % 70:03d}") for second in range(600)] + [
        (HOUR, "alone")
    ]
    archive.store(
        make_log_lines_df(spark, lines), roll=expr("unix_seconds(ingest_time) div 60")
    )
    expected = collect_row_multiset(archive.read())

    assert sorted(collect_rows(archive.compact(file_bytes=2000), "files")) == [
        (1,),
        (10,),
    ]
    assert sorted(collect_rows(archive.live_contents(), "files", "lines")) == [
        (1, 1),
        (3, 600),
    ]
    assert collect_row_multiset(archive.read()) == expected
    assert len(archive.superseded_folders("2025-03-10")) == 10
    assert len(archive.read().inputFiles()) == 4

    files_before = list_data_files(tmp_path)
    archive.compact(file_bytes=2000)
    assert list_data_files(tmp_path) == files_before

    archive.store(make_log_lines_df(spark, [(700, "later")]))
    expected[("live", "2025-03-10", "12", None, "later")] = 1
    assert collect_row_multiset(archive.read()) == expected
    archive.compact()
    assert collect_row_multiset(archive.read()) == expected
    assert sorted(collect_rows(archive.live_contents(), "files", "lines")) == [
        (1, 1),
        (1, 601),
    ]
    assert len(archive.superseded_folders("2025-03-10")) == 12


def test_roll_written_during_compaction_is_read_exactly_once(
    spark, archive, monkeypatch
):
    archive.store(
        make_log_lines_df(spark, [(0, "a"), (1, "b")]), roll=F.second("ingest_time")
    )
    original_files_per_hour = RawArchive._files_per_hour

    def count_then_ingest(*args):
        file_counts = original_files_per_hour(*args)
        archive.store(make_log_lines_df(spark, [(2, "c")]))
        return file_counts

    monkeypatch.setattr(RawArchive, "_files_per_hour", count_then_ingest)
    archive.compact()
    assert sorted(collect_rows(archive.read(), "line")) == [("a",), ("b",), ("c",)]


def test_read_ignores_uncommitted_compaction_output(spark, archive, tmp_path):
    archive.store(make_log_lines_df(spark, [(0, "x")]), roll=lit(1))
    staging_dir = tmp_path / "compacted/.spark-staging-1"
    uncommitted_dir = staging_dir / "archive_date=2025-03-10/archive_hour=12/roll=1"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.txt").write_text("x\n")
    assert collect_rows(archive.read(), "line") == [("x",)]


def test_event_log_compaction_preserves_hourly_summary(spark, awkward_tables):
    result = archive_compaction(spark, awkward_tables).toArrow()
    expected = run_duckdb_sql(awkward_tables, HOURLY_ARCHIVE_SUMMARY)
    assert_same_table(result.select(expected.column_names), expected)
    assert set(collect_rows(result, "files_after")) == {(1,)}
    assert max(collect_rows(result, "files_before")) > (1,)


def test_external_archive_reads_only_completed_files_for_requested_day(spark, tmp_path):
    for name in (
        "10/00/a.jsonl",
        "10/23/b.jsonl",
        "10/23/c.jsonl.tmp",
        "11/00/d.jsonl",
    ):
        path = tmp_path / "2025/03" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(path.name[0] + "\n")
    external_archive = ExternalHourlyArchive(spark, str(tmp_path))
    assert external_archive.days() == ["2025-03-10", "2025-03-11"]
    assert sorted(collect_rows(external_archive.read(["2025-03-10"]))) == [
        ("2025-03-10", "00", "a"),
        ("2025-03-10", "23", "b"),
    ]
    assert collect_rows(external_archive.read(["2025-03-12"])) == []


def test_backfill_handles_long_file_names_and_empty_overwrites(spark, tmp_path):
    archive = RawArchive(spark, f"{tmp_path}/archive")
    long_name = "履歴" * 60
    archive.backfill(make_uploads_df(spark, [(1, 0, long_name, "old")]))
    for load_id, content in enumerate(["a\nb\n", ""]):
        (tmp_path / "the file+1%").write_text(content)
        archive.backfill(
            read_uploads(spark, [f"{tmp_path}/the file+1%"], "2025-03-10", 0, load_id)
        )
        expected = [("the file+1%", line) for line in content.split()] + [
            (long_name, "old")
        ]
        assert sorted(collect_rows(archive.read(), "file_name", "line")) == expected
    archive.backfill(make_uploads_df(spark, [(2, 0, long_name, None)]))
    assert collect_rows(archive.read()) == []


def test_leading_byte_order_mark_is_preserved_in_every_tier(spark, archive):
    lines = ["\ufeff{}", "\ufeff\ufeff", "\ufffe", "\ufffe\ufeffx"]
    archive.store(
        make_log_lines_df(spark, enumerate(lines)), roll=F.second("ingest_time")
    )
    archive.backfill(make_uploads_df(spark, [(1, 0, line, line) for line in lines]))
    assert collect_row_multiset(archive.read(), "line") == Counter(zip(lines * 2))
    archive.compact()
    assert collect_row_multiset(archive.read(), "line") == Counter(zip(lines * 2))


def test_event_history_has_exact_ingest_times_and_stable_ids_across_compaction(
    spark, tmp_path
):
    archive = RawArchive(spark, f"{tmp_path}/archive")
    tables_dir = f"{tmp_path}/tables"
    lines = [
        (second + 0.000123, make_event_line(event_id=str(second % 7)))
        for second in range(0, 4000, 100)
    ]
    archive.store(
        make_log_lines_df(spark, lines + lines[:2]), roll=minute("ingest_time") % 3
    )
    load_event_history(archive, tables_dir, ["2025-03-10"])
    history = read_table(spark, tables_dir, "shop_events").toArrow()
    expected = [
        (time_at(second), str(int(second) % 7)) for second, _ in lines + lines[:2]
    ]
    assert collect_row_multiset(history, "ingest_time", "event_id") == Counter(expected)
    assert len(collect_row_multiset(history, "arrival_id")) == len(expected)

    archive.compact()
    load_event_history(archive, tables_dir, ["2025-03-10"])
    assert collect_row_multiset(
        read_table(spark, tables_dir, "shop_events")
    ) == collect_row_multiset(history)


@pytest.mark.parametrize("stops_midway", [False, True])
def test_erasure_removes_user_from_all_files_and_preserves_other_lines(
    spark, archive, tmp_path, monkeypatch, stops_midway
):
    # The shoppers and their malformed lines are synthetic test data.
    target_lines = [
        make_event_line(user_id="gone-1"),
        "{'user_id':'gone-1'}",
        '{"user_id":"gone-1',
    ]
    other_lines = [
        "",
        make_event_line(user_id="Gone-1"),
        make_event_line(),
        make_event_line(),
        '{"user_id":"u","cut',
    ]
    lines = [*enumerate(target_lines + other_lines), (HOUR, "another hour")]
    archive.store(make_log_lines_df(spark, lines), roll=F.second("ingest_time") % 2)
    archive.compact()
    archive.backfill(make_uploads_df(spark, [(1, 0, "only theirs", target_lines[0])]))
    unaffected_files = list_data_files(
        tmp_path / "live/archive_date=2025-03-10/archive_hour=13"
    )
    requests_df = make_df(
        spark, "user_id STRING", zip(["gone-1", "gone-1", "unknown", "", None])
    )

    def delete_compacted_and_fail(self, tier, lines):
        shutil.rmtree(tmp_path / "compacted")
        raise ConnectionError

    if stops_midway:
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(RawArchive, "_replace", delete_compacted_and_fail)
            erase_shoppers(archive, requests_df)
    else:
        assert erase_shoppers(archive, requests_df) == 4
    assert erase_shoppers(archive, requests_df) == 0
    assert collect_row_multiset(archive.read(), "line") == Counter(
        zip([*other_lines, "another hour"])
    )
    assert not any(b"gone-1" in path.read_bytes() for path in list_data_files(tmp_path))
    assert unaffected_files and all(path.exists() for path in unaffected_files)


def test_erasure_scans_archive_once_to_search_and_once_to_rewrite(spark, archive):
    # The shoppers are synthetic test data. The padding is large only as uncompressed text.
    lines = [
        make_event_line(user_id=f"u{i}", padding=" " * 20_000) for i in range(2)
    ] * 200
    archive.store(make_log_lines_df(spark, enumerate(lines)))
    bytes_before = get_bytes_read(spark)
    assert erase_shoppers(archive, make_df(spark, "user_id STRING", [("u0",)])) == 200
    assert round((get_bytes_read(spark) - bytes_before) / sum(map(len, lines))) == 2


@pytest.mark.usefixtures("plain_shuffles")
def test_erasure_counts_each_visible_line_once(spark, archive, tmp_path):
    # The shoppers and their malformed lines are synthetic test data.
    target_lines = (
        [make_event_line(user_id="gone-1")] * 2
        + ["'gone-1' 'gone-2' 'gone-1'"] * 2
        + ["\ufeff'gone-2"]
    )
    other_lines = [
        "",
        "",
        make_event_line(user_id=None),
        make_event_line(user_id=""),
        make_event_line(session_id="gone-1"),
    ]
    for roll in range(4):
        archive.store(
            make_log_lines_df(spark, enumerate(target_lines + other_lines)),
            roll=lit(roll),
        )
        if roll in (1, 2):
            archive.compact()
    archive.store(
        make_log_lines_df(spark, [(HOUR, line) for line in target_lines + other_lines])
    )
    requests_df = make_df(
        spark, "user_id STRING", zip(["gone-1", "gone-2", "gone-2", "", None])
    )

    assert erase_shoppers(archive, requests_df) == 5 * len(target_lines)
    assert collect_row_multiset(archive.read(), "line") == Counter(zip(5 * other_lines))
    file_contents = [
        path.read_text() for path in list_data_files(tmp_path) if path.suffix == ".txt"
    ]
    # On disk: five rolls, plus compacted copies of the first two and the first three.
    assert Counter("".join(file_contents).splitlines()) == Counter(
        (5 + 2 + 3) * other_lines
    )


def test_erasure_can_be_retried_after_crash_before_recording_emptied_folders(
    spark, archive, monkeypatch
):
    # The shopper is synthetic test data.
    target_line = make_event_line(user_id="gone")
    archive.store(
        make_log_lines_df(
            spark, [(0, target_line), (1, "other"), (2, "other"), (HOUR, target_line)]
        )
    )
    requests_df = make_df(spark, "user_id STRING", [("gone",)])
    failing_save = fail_after_first_call(RawArchive._save_survivors)
    monkeypatch.setattr(RawArchive, "_save_survivors", failing_save)
    with pytest.raises(ConnectionError):
        erase_shoppers(archive, requests_df)
    erase_shoppers(archive, requests_df)
    assert collect_rows(archive.read(), "line") == [("other",), ("other",)]


def test_erasure_is_noop_for_empty_archive_or_empty_requests(spark, archive, tmp_path):
    assert erase_shoppers(archive, make_df(spark, "user_id STRING", [("u",)])) == 0
    archive.store(make_log_lines_df(spark, [(0, make_event_line())]))
    files_before = list_data_files(tmp_path)
    assert erase_shoppers(archive, make_df(spark, "user_id STRING", [])) == 0
    assert list_data_files(tmp_path) == files_before


@pytest.mark.usefixtures("plain_shuffles")
def test_erasure_can_remove_all_lines(spark, archive):
    archive.store(
        make_log_lines_df(spark, [(0, make_event_line()), (1, make_event_line())])
    )
    assert erase_shoppers(archive, make_df(spark, "user_id STRING", [("u",)])) == 2
    assert collect_rows(archive.read()) == []
