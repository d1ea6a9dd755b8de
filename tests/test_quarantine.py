import pytest

from tests.support import collect_row_multiset
from tillstream.jobs.quarantine import quarantine_events, quarantine_lines
from tillstream.sources.tables import read_table


@pytest.mark.parametrize(
    ("job", "table"),
    [(quarantine_lines, "event_log"), (quarantine_events, "shop_events")],
)
def test_every_row_is_either_accepted_or_quarantined(
    spark, awkward_tables, tmp_path, job, table
):
    input_df = read_table(spark, awkward_tables, table)
    quarantined = collect_row_multiset(
        job(input_df, f"{tmp_path}/checked"), *input_df.columns
    )
    accepted = collect_row_multiset(
        spark.read.parquet(f"{tmp_path}/checked/verdict=accepted"), *input_df.columns
    )
    assert quarantined and accepted
    assert quarantined + accepted == collect_row_multiset(input_df)
