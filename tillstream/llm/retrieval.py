"""Exact top-k maximum inner product search over norm buckets (Teflioudi et al., 2015).

An inner product is the product of the two norms and the cosine similarity. Once a query has k
results, its k-th best score gives each bucket a local threshold: the minimum cosine similarity a
vector in that bucket needs. If that exceeds 1, the bucket and all buckets with smaller norms are
pruned. Otherwise candidates are selected by norm-based or coordinate-based pruning, whichever is
more selective, and verified by computing their inner products.
"""

import math
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tillstream.llm.batches import BatchIterator, map_batches, lengths_to_offsets
from tillstream.scratch import materialize_with_metrics
from tillstream.session import get_shuffle_partitions

# Norms within a band, and therefore within a bucket, differ by less than this factor.
_NORM_BAND_RATIO = 1.25
# Approximate limit on vector components per task, applied to candidates and queries separately.
_COMPONENTS_PER_TASK = 1 << 21
_QUERY_BATCH_SIZE = 256
_FOCUS_COORDINATES = 3
# If more than this fraction of pairs survives pruning, a dense matmul is faster than a gather.
_DENSE_FRACTION_THRESHOLD = 1 / 32
# Relative tolerance on every bound, so that rounding errors never prune a valid result.
_FLOAT_TOLERANCE = 1e-7


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    k: int = 5,
    skip_own_id: bool = True,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. If both have integer embeddings, scores are
    exact BIGINTs, and norms large enough to risk overflow raise a `ValueError`. With
    `skip_own_id`, the candidate with the same id as the query is excluded.

    Ties are broken by the smaller id. Rows with a null id, a null vector, or a null or non-finite
    component are dropped. Vectors with fewer dimensions are zero-padded. Rows are deduplicated by
    id, keeping the lexicographically smallest vector. Other columns are ignored, and an empty
    input produces an empty result.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    spark = candidates.sparkSession
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    sql_type = (
        "BIGINT"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "DOUBLE"
    )
    queries, query_stats = _materialize_valid_vectors(queries, sql_type)
    candidates, candidate_stats = _materialize_valid_vectors(candidates, sql_type)
    if (
        sql_type == "BIGINT"
        and query_stats["longest"] * candidate_stats["longest"] >= 2.0**63
    ):
        raise ValueError("these integer vectors could have products beyond 64 bits")
    width = max(query_stats["width"], candidate_stats["width"], 1)
    search = _TopKSearch(k, skip_own_id, bucket_size, width)

    rows_per_task = max(_COMPONENTS_PER_TASK // width, 1)
    target_shard_size = max(
        math.ceil(candidate_stats["rows"] / get_shuffle_partitions(spark)),
        4 * bucket_size,
    )
    partitioner = _ShardPartitioner.of(
        candidates, min(target_shard_size, rows_per_task)
    )
    num_blocks = max(math.ceil(query_stats["rows"] / rows_per_task), 1)
    sharded_candidates = candidates.withColumn(
        "shard", partitioner.shard_of_row()
    ).withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
    routed_queries = _route_queries(
        queries, candidates, search, partitioner
    ).withColumns(
        {
            "shard": explode(sequence(lit(0), "last_shard")),
            "block": pmod(F.hash("id"), num_blocks),
        }
    )

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        vectors = _VectorBatch.of(tile_queries, width)
        thresholds = tile_queries["floor"].to_numpy().copy()
        hits = search.run(vectors, thresholds, search.buckets(tile_candidates))
        columns = [vectors.ids[hits.query], hits.id, hits.score]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    tiles = routed_queries.groupBy("shard", "block").cogroup(
        sharded_candidates.groupBy("shard", "block")
    )
    hits_df = tiles.applyInArrow(
        search_tile, f"query_id BIGINT, vec_id BIGINT, score {sql_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class _VectorBatch(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> Self:
        components = pc.list_flatten(rows["vector"]).to_numpy()
        values = np.zeros((len(rows), width), components.dtype)
        sizes = pc.list_value_length(rows["vector"]).to_numpy()
        values[np.arange(width) < sizes[:, None]] = components
        return cls(rows["id"].to_numpy(), values, rows["norm"].to_numpy())

    def pick(self, rows: np.ndarray) -> Self:
        return type(self)(*(column[rows] for column in self))

    def directions(self) -> np.ndarray:
        return self.values / np.where(self.norms > 0, self.norms, 1)[:, None]


class _Hits(NamedTuple):
    query: np.ndarray
    id: np.ndarray
    score: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[Self]) -> Self:
        return cls(*map(np.concatenate, zip(*parts)))


class _NormBucket:
    """Vectors with similar norms, sorted by descending norm."""

    def __init__(self, vectors: _VectorBatch) -> None:
        self.vectors = vectors
        self.longest, self.shortest = vectors.norms[[0, -1]]

    def candidates(self, queries: _VectorBatch, thresholds: np.ndarray) -> np.ndarray:
        """Return a (query, vector) mask of the pairs that could reach the score threshold."""
        with np.errstate(divide="ignore", invalid="ignore"):
            min_norms = np.where(queries.norms > 0, thresholds / queries.norms, -np.inf)
            min_norms -= _FLOAT_TOLERANCE * self.longest
            min_cosines = min_norms / np.where(
                min_norms > 0, self.longest, self.shortest
            )
        norm_cutoffs = np.searchsorted(-self.vectors.norms, -min_norms, "right")
        is_candidate = np.arange(len(self.vectors.ids)) < norm_cutoffs[:, None]
        focus_coords, starts, ends = self._scan_ranges(
            queries, np.nan_to_num(min_cosines, nan=-1)
        )
        by_coordinate = (ends - starts).min(axis=1) < norm_cutoffs
        positions = self._places[focus_coords[by_coordinate]]
        starts = starts[by_coordinate, :, None]
        ends = ends[by_coordinate, :, None]
        is_candidate[by_coordinate] = ((positions >= starts) & (positions < ends)).all(
            axis=1
        )
        return is_candidate

    def _scan_ranges(
        self, queries: _VectorBatch, min_cosines: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each query's largest coordinates and the feasible ranges of their sorted lists.

        If a vector is within some angle of the query, their angles to any axis differ by at most
        that angle.
        """
        directions = queries.directions()
        focus_coords = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
        axis_angles = np.arccos(
            np.take_along_axis(directions, focus_coords, axis=1).clip(-1, 1)
        )
        max_angles = np.arccos(min_cosines.clip(-1, 1))[:, None]
        low = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _FLOAT_TOLERANCE
        high = np.cos(np.maximum(axis_angles - max_angles, 0)) + _FLOAT_TOLERANCE
        return focus_coords, *np.searchsorted(
            self._sorted_lists, [low + 3 * focus_coords, high + 3 * focus_coords]
        )

    @cached_property
    def _coordinates(self) -> np.ndarray:
        """Unit vector coordinates, offset per axis so their sorted lists form one sorted array."""
        directions = self.vectors.directions().T
        return directions + 3 * np.arange(len(directions))[:, None]

    @cached_property
    def _sorted_lists(self) -> np.ndarray:
        return np.sort(self._coordinates, axis=1).ravel()

    @cached_property
    def _places(self) -> np.ndarray:
        return np.searchsorted(self._sorted_lists, self._coordinates).astype(np.int32)


class _TopKSearch(NamedTuple):
    k: int
    skip_own_id: bool
    bucket_size: int
    width: int

    def buckets(self, rows: pa.Table) -> list[_NormBucket]:
        rows = rows.sort_by([("norm", "descending")])
        vectors = _VectorBatch.of(rows, self.width)
        bands = np.split(
            np.arange(len(rows)), np.flatnonzero(np.diff(rows["band"].to_numpy())) + 1
        )
        return [
            _NormBucket(vectors.pick(band[start : start + self.bucket_size]))
            for band in bands
            for start in range(0, len(band), self.bucket_size)
        ]

    def run(
        self,
        queries: _VectorBatch,
        thresholds: np.ndarray,
        buckets: Sequence[_NormBucket],
    ) -> _Hits:
        """Return the top k hits per query, raising `thresholds` in place to the k-th scores."""
        empty_hits = _Hits(
            *(np.empty(0, dtype) for dtype in (np.intp, np.int64, queries.values.dtype))
        )
        results = [empty_hits]
        for start in range(0, len(thresholds), _QUERY_BATCH_SIZE):
            active = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(thresholds)))
            top_hits = empty_hits
            for bucket in buckets:
                upper_bounds = (
                    queries.norms[active] * bucket.longest * (1 + _FLOAT_TOLERANCE)
                )
                active = active[thresholds[active] <= upper_bounds]
                if not len(active):
                    break
                hits = self._verify(queries.pick(active), thresholds[active], bucket)
                hits = _Hits.joined([top_hits, hits._replace(query=active[hits.query])])
                top_hits = self._keep_best(hits, thresholds)
            results.append(top_hits)
        return _Hits.joined(results)

    def _verify(
        self, queries: _VectorBatch, thresholds: np.ndarray, bucket: _NormBucket
    ) -> _Hits:
        vectors = bucket.vectors
        is_candidate = bucket.candidates(queries, thresholds)
        if self.skip_own_id:
            is_candidate &= queries.ids[:, None] != vectors.ids
        if (
            np.count_nonzero(is_candidate)
            > _DENSE_FRACTION_THRESHOLD * is_candidate.size
        ):
            products = queries.values.astype(np.float64) @ vectors.values.T.astype(
                np.float64
            )
            products[~is_candidate] = -np.inf
            if len(vectors.ids) >= self.k:
                thresholds = np.maximum(
                    thresholds, np.partition(products, -self.k)[:, -self.k]
                )
            is_candidate &= (
                products
                >= (thresholds - _FLOAT_TOLERANCE * queries.norms * bucket.longest)[
                    :, None
                ]
            )
        query_idx, vector_idx = np.nonzero(is_candidate)
        # Score pairwise so equal vectors score the same in any position and integers stay exact.
        chunks = np.array_split(
            np.arange(len(query_idx)), len(query_idx) * self.width // (1 << 20) + 1
        )
        scores = [
            (queries.values[query_idx[c]] * vectors.values[vector_idx[c]]).sum(axis=1)
            for c in chunks
        ]
        return _Hits(query_idx, vectors.ids[vector_idx], np.concatenate(scores))

    def _keep_best(self, hits: _Hits, thresholds: np.ndarray) -> _Hits:
        order = np.lexsort((hits.id, -hits.score, hits.query))
        query_idx = hits.query[order]
        rank = np.arange(1, len(order) + 1) - np.searchsorted(query_idx, query_idx)
        kth_idx = order[rank == self.k]
        thresholds[hits.query[kth_idx]] = np.maximum(
            thresholds[hits.query[kth_idx]], hits.score[kth_idx]
        )
        return _Hits(*(column[order[rank <= self.k]] for column in hits))


class _ShardPartitioner(NamedTuple):
    """Partitions candidates by descending norm band into shards of about `size` rows, sort-free."""

    bands: list[int]
    longest: np.ndarray
    offsets: np.ndarray
    size: int

    @classmethod
    def of(cls, candidates: DataFrame, size: int) -> Self:
        # Safe to collect: the range of a double allows only a few thousand bands.
        bands = candidates.groupBy("band").agg(count("*"), F.max("norm"))
        bands = (
            bands.toDF("band", "rows", "norm")
            .toArrow()
            .sort_by([("band", "descending")])
        )
        offsets = lengths_to_offsets(bands["rows"].to_numpy())
        return cls(bands["band"].to_pylist(), bands["norm"].to_numpy(), offsets, size)

    def shard_of_row(self) -> Column:
        band_position = array_position(
            lit(self.bands).cast("array<bigint>"), col("band")
        ).cast("int")
        offsets = lit(self.offsets.tolist()).cast("array<bigint>")
        start = get(offsets, band_position - 1)
        end = get(offsets, band_position)
        return floor((start + pmod(xxhash64("id"), end - start)) / self.size)

    def last_with_length(self, min_norms: np.ndarray) -> np.ndarray:
        """Return, for each norm, the last shard that can hold a vector with at least that norm."""
        row_counts = self.offsets[np.searchsorted(-self.longest, -min_norms, "right")]
        return np.maximum(row_counts - 1, 0) // self.size


def _materialize_valid_vectors(rows: DataFrame, kind: str) -> tuple[DataFrame, dict]:
    vectors = (
        rows.selectExpr(
            "bigint(vec_id) AS id", f"CAST(embedding AS ARRAY<{kind}>) AS vector"
        )
        .withColumn(
            "norm", expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))")
        )
        # Null, infinite and NaN components propagate to the norm; Spark orders NaN above infinity.
        .filter("id IS NOT NULL AND norm < double('inf')")
        .withColumn(
            "copy", row_number().over(Window.partitionBy("id").orderBy("vector"))
        )
        .filter("copy = 1")
        .selectExpr(
            "id",
            "vector",
            "norm",
            f"floor(log({_NORM_BAND_RATIO}, norm + 1e-300)) AS band",
        )
    )
    return materialize_with_metrics(
        vectors,
        expr("count(*) AS rows"),
        expr("coalesce(max(size(vector)), 0) AS width"),
        expr("coalesce(max(norm), 0) AS longest"),
    )


def _route_queries(
    queries: DataFrame,
    candidates: DataFrame,
    search: _TopKSearch,
    partitioner: _ShardPartitioner,
) -> DataFrame:
    """Add each query's initial score threshold (`floor`) and the `last_shard` it must search.

    The threshold comes from searching the `bucket_size` candidates with the largest norms.
    """
    seed_candidates = (
        candidates.orderBy(desc("norm"), "id").limit(search.bucket_size).toArrow()
    )
    seed_broadcast = queries.sparkSession.sparkContext.broadcast(seed_candidates)

    def route_batches(batches: BatchIterator) -> BatchIterator:
        buckets = search.buckets(seed_broadcast.value)
        for batch in batches:
            vectors = _VectorBatch.of(pa.table(batch), search.width)
            thresholds = np.full(len(batch), -np.inf)
            search.run(vectors, thresholds, buckets)
            min_norms = np.divide(
                thresholds, vectors.norms, np.zeros(len(batch)), where=thresholds > 0
            )
            last_shard = partitioner.last_with_length(
                min_norms * (1 - _FLOAT_TOLERANCE)
            )
            batch = batch.append_column("floor", pa.array(thresholds))
            yield batch.append_column("last_shard", pa.array(last_shard))

    return map_batches(
        queries,
        route_batches,
        f"{queries.schema.toDDL()}, floor DOUBLE, last_shard BIGINT",
    )
