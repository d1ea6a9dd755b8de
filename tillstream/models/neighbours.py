"""Approximate nearest neighbour search over unit vectors, using an inverted file (IVF) index.

Each vector is assigned to the bucket of its nearest centroid and compared with every vector in
the nearest buckets, which it probes. The probe count has no fixed cap: an exact search is run for
a sample of trial queries, and all vectors probe as many buckets as those trials need to reach
`_TARGET_RECALL`.

Larger tables need more probes, so the search avoids shuffling a row per probe. Each vector is
stored once in a pack (a serialized Arrow table of bounded size), and tasks read packs in pairs.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    lit,
    percentile,
    row_number,
    xxhash64,
)

from tillstream.llm.batches import BatchIterator, map_batches, lengths_to_offsets
from tillstream.scratch import materialize, materialize_with_metrics

_TARGET_RECALL = 0.99
_RECALL_TRIALS = 1024
_LEAST_MEAN_BUCKET = 256
_SAMPLES_PER_CENTROID = 32
_CLUSTERING_ITERATIONS = 5
_BLOCK_ROWS = 1024
_PACK_ROWS = 16 * _BLOCK_ROWS
# Floating-point rounding of a cosine varies with the shapes of the multiplied matrices.
_ROUNDING_TOLERANCE = 1e-12

_PAIR_SCHEMA = "id STRING, neighbour STRING, cosine DOUBLE"


def find_nearest_neighbours(
    vectors: DataFrame, limit: int, min_cosine: float
) -> DataFrame:
    """Return (`id`, `neighbour`, `cosine`) rows with a cosine above `min_cosine`.

    `vectors` must hold distinct (`id`, `vector`) rows. Each id gets its top `limit` neighbours
    from the buckets it probes.
    """
    vectors, metrics = materialize_with_metrics(vectors, expr("count(*) AS rows"))
    if not (num_rows := metrics["rows"]):
        return vectors.sparkSession.createDataFrame([], _PAIR_SCHEMA)
    num_buckets = math.ceil(num_rows / max(math.sqrt(num_rows), _LEAST_MEAN_BUCKET))
    shuffled = vectors.orderBy(xxhash64(lit("sample"), "id"), "id")
    training_rows = _SAMPLES_PER_CENTROID * num_buckets
    sample = (
        shuffled.limit(_RECALL_TRIALS + training_rows)
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    centroids = _cluster(_to_matrix(sample)[-training_rows:], num_buckets)
    num_probes = _probes_needed(
        vectors, sample[:_RECALL_TRIALS], centroids, limit, min_cosine
    )

    def assign_buckets(batches: BatchIterator) -> BatchIterator:
        for block in _iter_blocks(batches):
            cosines = _to_matrix(block) @ centroids.T
            # A vector probes every bucket whose centroid has at least this cosine with it.
            probe_thresholds = (
                np.partition(cosines, -num_probes, axis=1)[:, -num_probes]
                - _ROUNDING_TOLERANCE
            )
            with_bucket = block.append_column(
                "bucket", pa.array(cosines.argmax(axis=1))
            )
            yield with_bucket.append_column("reach", pa.array(probe_thresholds))

    schema = "id STRING, vector ARRAY<DOUBLE>, bucket BIGINT, reach DOUBLE"
    indexed_df = _assign_blocks(
        materialize(map_batches(vectors, assign_buckets, schema))
    )
    return _compare_packs(indexed_df, centroids, limit, min_cosine)


def _cluster(points: np.ndarray, num_buckets: int) -> np.ndarray:
    """Run spherical k-means and return the centroids."""
    centroids = points[:num_buckets]
    chunks = np.array_split(points, math.ceil(len(points) / _BLOCK_ROWS))
    for _ in range(_CLUSTERING_ITERATIONS):
        sums = centroids.copy()
        for chunk in chunks:
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


def _probes_needed(
    vectors: DataFrame,
    trials: pa.RecordBatch,
    centroids: np.ndarray,
    limit: int,
    min_cosine: float,
) -> int:
    """Return how many buckets the trial queries must probe to reach `_TARGET_RECALL`."""

    def search_exact(batches: BatchIterator) -> BatchIterator:
        bucket_ranks = _rank_centroids(trials, centroids).argsort(axis=1) + 1
        thresholds = np.full(len(trials), min_cosine)
        for block in _iter_blocks(batches):
            trial_idx, candidate_idx, cosines = _find_top_pairs(
                trials, block, limit, thresholds
            )
            probes = bucket_ranks[
                trial_idx,
                (_to_matrix(block) @ centroids.T).argmax(axis=1)[candidate_idx],
            ]
            yield pa.record_batch(
                {"trial": trial_idx, "cosine": cosines, "probes": probes}
            )

    rank_window = Window.partitionBy("trial").orderBy(desc("cosine"), "probes")
    (num_probes,) = (
        map_batches(vectors, search_exact, "trial BIGINT, cosine DOUBLE, probes BIGINT")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= limit)
        .agg(ceil(percentile("probes", _TARGET_RECALL)))
        .first()
    )
    return num_probes or 1


def _assign_blocks(bucketed_df: DataFrame) -> DataFrame:
    """Add each vector's `block` within its bucket, and the `pack` that holds that block."""
    spark = bucketed_df.sparkSession
    # Safe to collect: one row per centroid, at most the square root of the number of vectors.
    bucket_sizes = (
        bucketed_df.groupBy("bucket")
        .agg(count("*").alias("members"))
        .toArrow()
        .sort_by("bucket")
    )
    offsets = lengths_to_offsets(bucket_sizes["members"].to_numpy())
    layout = spark.createDataFrame(
        bucket_sizes.append_column("first_row", pa.array(offsets[:-1]))
    )
    rows_per_core = math.ceil(offsets[-1] / spark.sparkContext.defaultParallelism)
    pack_rows = min(max(rows_per_core, _BLOCK_ROWS), _PACK_ROWS)
    return (
        bucketed_df.join(broadcast(layout), "bucket")
        .withColumn("blocks", expr(f"ceil(members / {_BLOCK_ROWS})"))
        .withColumn("block", expr("pmod(xxhash64('block', id), blocks)"))
        .withColumn(
            "pack", expr(f"(first_row + block * members DIV blocks) DIV {pack_rows}")
        )
        .select(*bucketed_df.columns, "block", "pack")
    )


def _compare_packs(
    indexed_df: DataFrame, centroids: np.ndarray, limit: int, min_cosine: float
) -> DataFrame:
    """Cross join the packs and keep the top `limit` neighbours of each vector.

    If a vector has `limit` neighbours in its own pack, the lowest of their cosines is a lower
    bound for its results. That bound is stored as `floor` and prunes most pairs before the shuffle.
    """

    def build_pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(key, "ascending") for key in ("bucket", "block", "id")])
        thresholds = np.full(len(rows), min_cosine, np.float64)
        query_idx, _, cosines, ranks = _search_pack(
            rows, rows, centroids, limit, thresholds
        )
        is_last = ranks == limit
        thresholds[query_idx[is_last]] = np.maximum(
            cosines[is_last] - _ROUNDING_TOLERANCE, min_cosine
        )
        return pa.table(
            {
                "pack": [
                    _serialize_rows(rows.append_column("floor", pa.array(thresholds)))
                ]
            }
        )

    def search_pack_pairs(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            for pair in zip(*batch.columns):
                queries, candidates = (
                    pa.ipc.open_stream(p.as_buffer()).read_all() for p in pair
                )
                thresholds = queries["floor"].to_numpy()
                query_idx, candidate_idx, cosines, _ = _search_pack(
                    queries, candidates, centroids, limit, thresholds
                )
                ids = queries["id"].take(query_idx)
                neighbour_ids = candidates["id"].take(candidate_idx)
                yield from pa.table(
                    {"id": ids, "neighbour": neighbour_ids, "cosine": cosines}
                ).to_batches()

    packs = materialize(
        indexed_df.groupBy("pack").applyInArrow(build_pack, "pack BINARY")
    )
    # With this hint, each task reads a partition of each side from the files, with no exchange.
    pack_pairs = packs.toDF("visitors").crossJoin(
        packs.toDF("members").hint("shuffle_replicate_nl")
    )
    rank_window = Window.partitionBy("id").orderBy(desc("cosine"), "neighbour")
    return (
        map_batches(pack_pairs, search_pack_pairs, _PAIR_SCHEMA)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= limit)
        .drop("position")
    )


def _search_pack(
    queries: pa.Table,
    candidates: pa.Table,
    centroids: np.ndarray,
    limit: int,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Merge `_find_top_pairs` results across the blocks each query probes, adding 1-based ranks."""
    query_vectors = _to_matrix(queries)
    probe_thresholds = queries["reach"].to_numpy()
    queries = queries.select(["id", "vector"])
    bucket_ids = candidates["bucket"].to_numpy()
    block_ids = candidates["block"].to_numpy()
    block_starts = np.flatnonzero(
        np.diff(bucket_ids, prepend=-1) | np.diff(block_ids, prepend=-1)
    ).tolist()
    matches = []
    for start, end in zip(block_starts, [*block_starts[1:], len(candidates)]):
        probing_idx = np.flatnonzero(
            query_vectors @ centroids[bucket_ids[start]] >= probe_thresholds
        )
        for chunk in np.array_split(probing_idx, len(probing_idx) // _BLOCK_ROWS + 1):
            query_idx, candidate_idx, cosines = _find_top_pairs(
                queries.take(chunk), candidates[start:end], limit, thresholds[chunk]
            )
            matches.append((chunk[query_idx], start + candidate_idx, cosines))
    query_idx, candidate_idx, cosines = map(np.concatenate, zip(*matches))
    order = np.lexsort(
        (pc.rank(candidates["id"]).to_numpy()[candidate_idx], -cosines, query_idx)
    )
    ranks = (
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) + 1
    )
    top_idx = order[ranks <= limit]
    return (
        query_idx[top_idx],
        candidate_idx[top_idx],
        cosines[top_idx],
        ranks[ranks <= limit],
    )


def _find_top_pairs(
    queries, candidates, limit: int, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return query indices, candidate indices and cosines for each query's top `limit` matches.

    Self-matches and matches at or below the query's threshold are excluded.
    """
    if not len(queries) or not len(candidates):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    cosines = _to_matrix(queries) @ _to_matrix(candidates).T
    self_idx = pc.index_in(queries["id"], candidates["id"]).fill_null(-1).to_numpy()
    cosines[self_idx >= 0, self_idx[self_idx >= 0]] = -np.inf
    matched_idx = np.flatnonzero(cosines.max(axis=1) > thresholds)
    cosines = cosines[matched_idx]
    top_idx = np.argpartition(-cosines, min(limit, len(candidates)) - 1, axis=1)[
        :, :limit
    ]
    row_idx, col_idx = np.nonzero(
        np.take_along_axis(cosines, top_idx, axis=1) > thresholds[matched_idx, None]
    )
    candidate_idx = top_idx[row_idx, col_idx]
    return matched_idx[row_idx], candidate_idx, cosines[row_idx, candidate_idx]


def _rank_centroids(block: pa.RecordBatch, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(-(_to_matrix(block) @ centroids.T), axis=1, kind="stable")


def _iter_blocks(batches: BatchIterator) -> BatchIterator:
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            yield batch[start : start + _BLOCK_ROWS]


def _to_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)


def _serialize_rows(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()
