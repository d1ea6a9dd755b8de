"""Tests for streaming state storage and values persisted in the checkpoint."""

from tests.support import make_event, make_event_batches, collect_rows
from tillstream.session import SHUFFLE_PARTITIONS, overriding
from tillstream.sources.files import read_folder
from tillstream.streaming.replay import replay
from tillstream.streaming.runner import StreamRunConfig, get_or_create_checkpoint_value
from tillstream.streaming.trends import TREND_LOG_SCHEMA, start_trend_log


def test_small_state_is_persisted_per_shuffle_partition(spark, tmp_path):
    log_path = f"{tmp_path}/log"
    run_config = StreamRunConfig(f"{tmp_path}/state")
    click_batches = make_event_batches(
        spark, [make_event("click", 0), make_event("click", 60)]
    )
    with overriding(spark, {SHUFFLE_PARTITIONS: "3"}):
        replay(
            click_batches,
            lambda stream_df: start_trend_log(stream_df, log_path, run_config),
        )
    assert (
        collect_rows(read_folder(spark, log_path, TREND_LOG_SCHEMA), "count")
        == [(1,)] * 4
    )
    assert len(list(tmp_path.rglob("*.changelog"))) == 2 * 3


def test_existing_checkpoint_value_is_reused(spark, tmp_path):
    values = iter(["first é", "second"])
    results = [
        get_or_create_checkpoint_value(spark, str(tmp_path), "choice", values.__next__)
        for _ in range(2)
    ]
    assert results == ["first é"] * 2
