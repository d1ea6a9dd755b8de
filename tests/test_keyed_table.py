import json
import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import make_df, collect_rows
from tillstream.sources import keyed_table
from tillstream.sources.keyed_table import KeyedTable

SCHEMA = "key STRING, value INT"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"], fold_every=3)


def test_new_table_is_empty(table):
    assert table.read().columns == ["key", "value"]
    assert collect_rows(table.read()) == []


def test_upserts_and_deletes_match_dict_across_compaction_and_cleanup(spark, table):
    rng, expected = random.Random(5), {}
    for version in range(1, 12):
        updates = {
            key: rng.choice([version, None]) for key in rng.sample("abcdefgh", 3)
        }
        deleted_keys = rng.sample("abcdefgh", 2) if version % 2 else []
        upserted_df = table.upsert(
            make_df(spark, SCHEMA, updates.items()),
            withdrawing=(
                make_df(spark, "key STRING", deleted_keys) if deleted_keys else None
            ),
        )
        expected = {
            key: expected[key] for key in expected if key not in deleted_keys
        } | updates
        assert dict(collect_rows(upserted_df)) == updates
        assert sorted(collect_rows(table.read())) == sorted(expected.items())

    assert len(table.superseded_folders()) == 8
    for folder in table.superseded_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    table.upsert(make_df(spark, SCHEMA, [("z", 0)]))
    assert dict(collect_rows(table.read())) == expected | {"z": 0}


def test_failed_upsert_is_not_committed(spark, table):
    table.upsert(make_df(spark, SCHEMA, [("a", 1)]), label="first")
    failing_df = spark.range(8).selectExpr(
        "string(id) AS key", "int(7 div (7 - id)) AS value"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df, label="second")
    assert collect_rows(table.read()) == [("a", 1)]
    assert table.has_applied("first") and not table.has_applied("second")

    table.upsert(make_df(spark, SCHEMA, [("a", 2)]), label="second")
    assert collect_rows(table.read()) == [("a", 2)]


def test_read_is_snapshot_isolated_and_lookup_filters_by_key(spark, table):
    table.upsert(make_df(spark, SCHEMA, [("a", 1), ("b", 1)]))
    snapshot_df = table.read()
    table.upsert(make_df(spark, SCHEMA, [("a", 2)]))
    assert dict(collect_rows(snapshot_df)) == {"a": 1, "b": 1}
    assert collect_rows(
        table.lookup(make_df(spark, "key STRING", ["a", "a", "x"]))
    ) == [("a", 2)]


def test_upsert_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.upsert(make_df(spark, SCHEMA, []), label="../elsewhere")


def test_long_commit_history_needs_no_directory_listing(spark, table, monkeypatch):
    table.upsert(make_df(spark, SCHEMA, [("a", 1), ("b", 1)]), label="first")
    table.upsert(make_df(spark, SCHEMA, []))
    # Write synthetic commits to simulate a long history of no-op upserts.
    commits_dir = Path(table.path, "_commits")
    _, *commit_fields = json.loads((commits_dir / "2").read_text())
    for version in range(3, 20_001):
        (commits_dir / str(version)).write_text(json.dumps([version, *commit_fields]))
        Path(table.path, f"v{version:010d}-old").mkdir()
    monkeypatch.delattr(keyed_table, "matching")

    table.upsert(make_df(spark, SCHEMA, [("a", 2)]), label="latest")
    assert (commits_dir / "20001").exists()
    assert dict(collect_rows(table.read())) == {"a": 2, "b": 1}
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    assert list(map(table.has_applied, ("first", "latest", "next"))) == [
        True,
        True,
        False,
    ]


def test_lookup_prunes_buckets_by_key(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], fold_every=2, bucket_bytes=2000
    )
    for value in (1, 2):
        table.upsert(
            spark.range(3000 // value).selectExpr("string(id) key", f"{value} value")
        )
    matched_df = table.lookup(
        make_df(spark, "key STRING", zip(["7", "2999", "absent"]))
    )
    assert dict(collect_rows(matched_df)) == {"7": 2, "2999": 1}
    assert len(matched_df.inputFiles()) <= 3 < 8 <= len(table.read().inputFiles())
    assert table.read().count() == 3000
