import math

import numpy as np
import pytest

from tests.llm.support import read_stored_rows, with_conflicting_columns
from tests.support import collect_rows
from tillstream.llm import retrieval
from tillstream.llm.plans import best_matching_vectors
from tillstream.llm.retrieval import top_inner_products


def vectors(spark, rows, element_type="BIGINT"):
    return spark.createDataFrame(
        rows, f"vec_id BIGINT, embedding ARRAY<{element_type}>"
    ).coalesce(2)


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in candidates
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(
            sorted(scores, key=lambda s: (-s[0], s[1]))[:k], 1
        ):
            yield query_id, rank, vec_id, score


@pytest.mark.parametrize("width, spread", [(3, 0.0), (3, 1.5), (24, 0.7)])
def test_results_are_exact_across_shards_blocks_and_buckets(
    spark, monkeypatch, width, spread
):
    monkeypatch.setattr(retrieval, "_COMPONENTS_PER_TASK", 100 * width)
    rng = np.random.default_rng(width)
    embeddings = rng.normal(size=(600, width))
    embeddings *= (
        40
        * rng.lognormal(0, spread, (600, 1))
        / np.linalg.norm(embeddings, axis=1)[:, None]
    )
    embeddings[::3], embeddings[4::50] = embeddings[0], 0
    rows = list(enumerate(embeddings.astype(int).tolist()))
    result_df = top_inner_products(
        vectors(spark, rows[::4]), vectors(spark, rows), bucket_size=32
    )
    assert sorted(collect_rows(result_df)) == list(
        brute_force_top_k(rows[::4], rows, 5)
    )


def test_bucket_prunes_by_norm_or_coordinate():
    angles = np.linspace(0, 2 * math.pi, 100, endpoint=False)
    norms = np.linspace(1.2, 1.0, 100)
    rotated = norms[:, None] * np.column_stack([np.cos(angles), np.sin(angles)])
    aligned = norms[:, None] * [1.0, 0.0]
    query = retrieval._VectorBatch(np.array([-1]), np.array([[1.0, 0.0]]), np.ones(1))
    for embeddings, min_score, max_candidates in (
        (rotated, 0.9, 25),
        (aligned, 1.19, 5),
    ):
        bucket = retrieval._NormBucket(
            retrieval._VectorBatch(np.arange(100), embeddings, norms)
        )
        (candidate_mask,) = bucket.candidates(query, np.array([min_score]))
        assert (
            candidate_mask[embeddings[:, 0] >= min_score].all()
            and candidate_mask.sum() <= max_candidates
        )


def test_drops_invalid_and_duplicate_rows_and_pads_short_vectors(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [-1.0, -2.5]),
        (3, [0.5]),
        (4, []),
        (5, [1.0, 2.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [math.inf]),
        (None, [1.0]),
    ]
    duplicate_rows = [valid_rows[0], (1, [9.0, 9.0])]
    vectors_df = with_conflicting_columns(
        vectors(spark, valid_rows + invalid_rows + duplicate_rows, "DOUBLE")
    )
    result_df = top_inner_products(vectors_df, vectors_df, k=9)
    assert sorted(collect_rows(result_df)) == list(
        brute_force_top_k(valid_rows, valid_rows, 9)
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    rows = [(0, [1 << 30, 1]), *((n, [1 << 30, n]) for n in range(1, 9))]
    result_df = top_inner_products(vectors(spark, rows[:1]), vectors(spark, rows), k=2)
    assert sorted(collect_rows(result_df)) == [
        (0, 1, 8, (1 << 60) + 8),
        (0, 2, 7, (1 << 60) + 7),
    ]


def test_empty_input_returns_no_rows(spark):
    vectors_df = vectors(spark, [(1, [1]), (2, [2])])
    empty_df = vectors(spark, [])
    assert (
        collect_rows(top_inner_products(vectors_df, empty_df))
        == collect_rows(top_inner_products(empty_df, vectors_df))
        == []
    )


def test_stored_embeddings_match_brute_force(spark, data_dir):
    rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in read_stored_rows(data_dir, "embeddings")
    ]
    expected = sorted(
        brute_force_top_k([row for row in rows if row[0] % 50 == 0], rows, 5)
    )
    assert (
        sorted(collect_rows(best_matching_vectors(spark, f"{data_dir}/sf0.01")))
        == expected
    )
