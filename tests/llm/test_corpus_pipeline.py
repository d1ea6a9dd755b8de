import pytest

import corpus_pipeline
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_row_multiset, make_df, collect_rows
from tillstream.scratch import materialize

# Synthetic benchmark item.
BENCHMARK_ITEM = prose("item", 30)


@pytest.fixture
def tables(spark, tmp_path):
    benchmark_df = make_df(spark, "item_id BIGINT, text STRING", [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, tables):
    clean_rows = [(200 + n, prose(n, 1500), "xx", "web") for n in range(6)]
    duplicate_rows = [
        (300, clean_rows[0][1], "xx", "books"),
        (301, f"{clean_rows[1][1]} more", "xx", None),
    ]
    contaminated_row = (302, f"{prose(9, 100)} {BENCHMARK_ITEM}", "xx", "web")
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [*make_edge_case_rows(), *clean_rows, *duplicate_rows, contaminated_row],
        )
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [(0, 1, 2), (101, 300, 301), (302,)], strict=True
    ):
        filtered_df = materialize(stage(spark, docs, tables))
        assert filtered_df.dtypes == docs.dtypes and collect_row_multiset(
            filtered_df
        ) <= collect_row_multiset(docs)
        assert collect_row_multiset(docs, "doc_id") - collect_row_multiset(
            filtered_df, "doc_id"
        ) == {(n,): 1 for n in dropped_ids}
        docs = filtered_df
    assert set(collect_rows(pack(spark, docs, tables), "doc_id")) == set(
        collect_rows(docs, "doc_id")
    )


def test_empty_corpus_produces_empty_output(spark, tables):
    make_documents_df(spark, []).write.parquet(f"{tables}/documents.parquet")
    assert collect_rows(corpus_pipeline.run(spark, tables)) == []
