"""Test the nearest-neighbour search for similar products against brute-force cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.support import collect_rows
from tillstream.models import neighbours, similarity
from tillstream.models.neighbours import find_nearest_neighbours
from tillstream.session import overriding
from tillstream.sources.tables import read_table

CHANCE_SIMILARITY = 2 / math.sqrt(32)


def compute_recall(actual_pairs, ids, vectors):
    expected_pairs = set()
    for i, vector in enumerate(vectors):
        similarities = vectors @ vector
        similarities[i] = -1
        expected_pairs |= {
            (ids[i], ids[j])
            for j in similarities.argpartition(-5)[-5:]
            if similarities[j] > CHANCE_SIMILARITY
        }
    return len(expected_pairs.intersection(actual_pairs)) / len(expected_pairs)


def generate_clustered_vectors(num_vectors, crowds, noise):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(crowds, 32))[np.arange(num_vectors) % crowds]
    vectors += noise * rng.normal(size=vectors.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def run_neighbour_search(spark, vectors):
    ids = [str(n) for n in range(len(vectors))]
    vectors_df = spark.createDataFrame(pa.table({"id": ids, "vector": list(vectors)}))
    pairs = find_nearest_neighbours(vectors_df, 5, CHANCE_SIMILARITY).toArrow()
    return zip(pairs["id"].to_numpy(), pairs["neighbour"].to_numpy()), ids


def get_shuffle_bytes(plan):
    children = plan.children()
    shuffle_metric = plan.metrics().get("shuffleBytesWritten")
    node_bytes = shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    return node_bytes + sum(
        get_shuffle_bytes(children.apply(n)) for n in range(children.size())
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_recall_is_high_on_stored_products(spark, data_dir, monkeypatch, size):
    captured_dfs = []
    original_product_vectors = similarity.product_vectors

    def capture_product_vectors(interactions_df):
        captured_dfs.append(original_product_vectors(interactions_df))
        return captured_dfs[0]

    monkeypatch.setattr(similarity, "product_vectors", capture_product_vectors)
    similar_df = similarity.find_similar_products(
        read_table(spark, f"{data_dir}/{size}", "shop_events")
    )
    ids, *components = zip(*collect_rows(captured_dfs[0]))
    actual_pairs = collect_rows(similar_df, "product_id", "similar_product_id")
    assert compute_recall(actual_pairs, ids, np.array(components).T) >= 0.97


def test_recall_is_high_on_unclustered_vectors(spark):
    vectors = generate_clustered_vectors(6000, crowds=6000, noise=0)
    assert compute_recall(*run_neighbour_search(spark, vectors), vectors) >= 0.97


def test_compares_all_blocks_of_oversized_bucket(spark, monkeypatch):
    monkeypatch.setattr("tillstream.models.neighbours._LEAST_MEAN_BUCKET", 3000)
    vectors = generate_clustered_vectors(3000, crowds=1, noise=0.05)
    assert compute_recall(*run_neighbour_search(spark, vectors), vectors) == 1


@pytest.mark.parametrize("rows", [2000, 12000])
def test_search_shuffles_less_than_twice_the_input_size(spark, rows):
    vectors = generate_clustered_vectors(rows, crowds=rows, noise=0)
    vectors_table = pa.table(
        {"id": [str(n) for n in range(rows)], "vector": list(vectors)}
    )
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        neighbours_df = find_nearest_neighbours(
            spark.createDataFrame(vectors_table), 5, CHANCE_SIMILARITY
        )
        pairs = neighbours_df.toArrow()
    assert (
        0
        < get_shuffle_bytes(neighbours_df._jdf.queryExecution().executedPlan())
        < 2 * vectors.nbytes
    )
    assert len(pairs) == 5 * rows


def test_search_is_exact_within_probed_buckets(spark, monkeypatch):
    vectors = generate_clustered_vectors(5000, crowds=2, noise=1)
    centroids = np.eye(32)[:6]
    monkeypatch.setattr(neighbours, "_cluster", lambda *_: centroids)
    monkeypatch.setattr(neighbours, "_probes_needed", lambda *_: 2)
    probed_buckets = np.argsort(-vectors @ centroids.T, axis=1)[:, :2]
    expected_pairs = []
    for i, vector in enumerate(vectors):
        similarities = np.where(
            np.isin(probed_buckets[:, 0], probed_buckets[i]), vectors @ vector, -1
        )
        similarities[i] = -1
        expected_pairs += [
            (str(i), str(j))
            for j in similarities.argpartition(-5)[-5:]
            if similarities[j] > CHANCE_SIMILARITY
        ]
    actual_pairs, _ = run_neighbour_search(spark, vectors)
    assert sorted(actual_pairs) == sorted(expected_pairs)


def test_identical_vectors_get_exactly_k_neighbours(spark):
    pairs, ids = run_neighbour_search(
        spark, generate_clustered_vectors(3000, crowds=1, noise=0)
    )
    assert sorted(
        query_id for query_id, neighbour_id in set(pairs) if query_id != neighbour_id
    ) == sorted(ids * 5)


@pytest.mark.parametrize(
    "rows", [[], [("a", [1.0, 0.0])], [("a", [0.0, 0.0]), ("b", [0.0, 0.0])]]
)
def test_returns_no_pairs_when_no_neighbours_exist(spark, rows):
    vectors_df = spark.createDataFrame(rows, "id STRING, vector ARRAY<DOUBLE>")
    assert collect_rows(find_nearest_neighbours(vectors_df, 5, CHANCE_SIMILARITY)) == []
