"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

Each bit position is assigned a nonzero vector over GF(2) of dimension radius + 1. Each nonzero
vector v defines a mask: the positions whose vector has an odd dot product with v. If two
fingerprints are within the Hamming radius, the vectors of their differing positions span at most
radius dimensions. Some v is therefore orthogonal to all of them, and the fingerprints collide
under its mask. This guarantees no false negatives.
"""

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillstream.llm.batches import (
    BatchIterator,
    map_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    slice_by_size,
    chunk_text_batches,
    unpack_binary_array,
)
from tillstream.llm.words import tokenize_words
from tillstream.operators.graphs import connected_components
from tillstream.operators.skew import salted_join
from tillstream.scratch import materialize, materialize_with_metrics

SHINGLE_SEED = 42
MAX_HAMMING_RADIUS = 8

_SAMPLES_PER_SKEWED_BUCKET = 32
_MEMBERS_PER_CHUNK = 1 << 18
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, radius: int = 4, bucket_size: int = 1024
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance `radius`.

    Returns one row per input row, with `doc_id`, `fingerprint` (64 bits as a BIGINT) and
    `component_id`, the smallest id in the group. Buckets with more than about `bucket_size`
    distinct fingerprints are split further, which does not affect the result.

    Null and empty texts have fingerprint 0 and are grouped like any other. Long texts are not
    truncated, and duplicate rows are preserved. A row with a null id is assigned to its group but
    never determines the `component_id`. Other columns are ignored, and an empty input produces an
    empty result.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    roots = connected_components(
        find_spanning_edges(distinct_fingerprints, radius, bucket_size)
    )
    with_roots = salted_join(
        fingerprints, roots.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    members = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    # Materializing the ids also lets Spark split skewed groups that are too small to be salted.
    component_ids = materialize(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return salted_join(members, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`.

    All columns are preserved. Rows with the same id, including null, are treated as one document
    and deduplicated to the row whose text sorts first.
    """
    groups = find_near_duplicate_groups(
        docs, shingle_words=shingle_words, radius=radius
    )
    # A struct join key is null-safe, so the window and the join can share one shuffle.
    join_key = struct(expr("bigint(doc_id) AS doc_id")).alias("key")
    keyed_docs = docs.select(join_key, struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(asc_nulls_last("row.text"))
    )
    deduplicated = keyed_docs.withColumn("copy", row_number).filter("copy = 1")
    canonical_keys = groups.filter("doc_id <=> component_id").select(join_key)
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the `doc_id` and SimHash `fingerprint` of each row.

    A fingerprint bit is set if it is set in more than half of the text's shingle hashes. A text
    with fewer than `shingle_words` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs a word, got {shingle_words}")

    def fingerprint_batches(batches: BatchIterator) -> BatchIterator:
        for chunk in chunk_text_batches(batches, 1 << 20):
            fingerprints = _majority_bits(*_hash_shingles(chunk["text"], shingle_words))
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "fingerprint": fingerprints}
            )

    texts = docs.selectExpr("bigint(doc_id)", "string(text)")
    return map_batches(texts, fingerprint_batches, "doc_id BIGINT, fingerprint BIGINT")


@lru_cache(maxsize=4096)
def covering_masks(radius: int, equal_bits: int = 0) -> np.ndarray:
    """Return the covering LSH masks for values that already match on `equal_bits`.

    Any two such values within Hamming distance `radius` collide under at least one mask. Each mask
    contains `equal_bits` and about half of the remaining bits.
    """
    if not 0 <= radius <= MAX_HAMMING_RADIUS:
        raise ValueError(
            f"the radius must be from 0 to {MAX_HAMMING_RADIUS}, got {radius}"
        )
    free_bits = [bit for bit in range(64) if not equal_bits >> bit & 1]
    # Unit vectors go first so every mask gains a bit, then odd weights to balance short masks.
    vectors = sorted(
        range(1, 2 << radius), key=lambda v: (v.bit_count() % 2 == 0, v.bit_count())
    )
    parities = (
        np.bitwise_count(
            np.array(vectors)[:, None] & np.resize(vectors, len(free_bits))
        )
        % 2
    )
    bit_values = np.left_shift(np.int64(1), np.array(free_bits, np.int64))
    return np.unique(np.bitwise_or.reduce(parities * bit_values, axis=1) | equal_bits)


def find_spanning_edges(
    distinct_fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return edges (`high`, `low`) with the same connected components as all pairs within `radius`.

    Members of a skewed bucket already match on its mask, so they are re-bucketed with covering
    masks over the remaining bits. Each iteration halves those bits, which bounds the number of
    distinct values in a bucket. `distinct_fingerprints` is scanned several times, so it should be
    materialized.
    """
    masks = lit(covering_masks(radius).tolist()).cast("array<bigint>")
    entries = distinct_fingerprints.select("fingerprint", explode(masks).alias("mask"))
    unskewed_dfs = []
    while True:
        entries = entries.withColumn("key", expr("fingerprint & mask"))
        skewed_buckets, metrics = materialize_with_metrics(
            _find_skewed_buckets(entries, radius, bucket_size),
            count("*").alias("buckets"),
        )
        if not metrics["buckets"]:
            break
        unskewed_dfs.append(entries.join(skewed_buckets, ["mask", "key"], "left_anti"))
        skewed_entries = entries.join(
            skewed_buckets, ["mask", "key"], "left_semi"
        ).drop("key")
        entries = _split_skewed_buckets(
            materialize(skewed_entries.hint("rebalance")), radius
        )

    def build_edges(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            sizes = pc.list_value_length(batch["members"]).to_numpy()
            for chunk_slice in slice_by_size(sizes, _MEMBERS_PER_CHUNK):
                members = batch["members"][chunk_slice].flatten().to_numpy()
                yield _build_star_edges(members, sizes[chunk_slice], radius)

    buckets = (
        reduce(DataFrame.unionByName, unskewed_dfs, entries)
        .repartition("mask", "key")
        .groupBy("mask", "key")
        .agg(collect_list("fingerprint").alias("members"))
    )
    candidate_buckets = buckets.select("members").filter(size("members") > 1)
    return map_batches(candidate_buckets, build_edges, "high BIGINT, low BIGINT")


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and the number of shingles per text."""
    words, text_offsets = tokenize_words(texts)
    data, word_offsets = unpack_binary_array(
        pc.binary_join_element_wise(words, "", " ")
    )
    word_counts = np.diff(text_offsets) - 1
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = concat_ranges(text_offsets[:-1], shingle_counts)
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    shingles = map(data.tobytes().__getitem__, map(slice, starts.data, ends.data))
    hashes = map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    return np.fromiter(hashes, "<u8", len(first_words)), shingle_counts


def _majority_bits(hashes: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
    bin_offsets = offsets_to_parent_indices(lengths_to_offsets(shingle_counts)) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(shingle_counts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _find_skewed_buckets(
    entries: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Detect oversized buckets from a sample. Sampling error affects only performance."""
    stride = max(bucket_size // _SAMPLES_PER_SKEWED_BUCKET, 1)
    sampled = entries.filter(pmod(xxhash64("fingerprint"), stride) == 0)
    can_split = 64 - bit_count("mask") > radius
    sample_counts = sampled.filter(can_split).groupBy("mask", "key").count()
    return sample_counts.filter(col("count") * stride > bucket_size).drop("count")


def _split_skewed_buckets(entries: DataFrame, radius: int) -> DataFrame:
    def expand_masks(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            masks = [covering_masks(radius, mask) for mask in batch["mask"].to_pylist()]
            fingerprints = np.repeat(
                batch["fingerprint"].to_numpy(), list(map(len, masks))
            )
            yield pa.record_batch(
                {"fingerprint": fingerprints, "mask": np.concatenate(masks)}
            )

    return map_batches(entries, expand_masks, "fingerprint BIGINT, mask BIGINT")


def _build_star_edges(
    members: np.ndarray, sizes: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Link each fingerprint to the minimum of its connected component within these buckets."""
    values, nodes = np.unique(members, return_inverse=True)
    parents = np.arange(len(values))
    for left, right in _find_close_pairs(members, sizes, radius):
        _union_components(parents, nodes[left], nodes[right])
    roots = values[_find_roots(parents, np.arange(len(values)))]
    is_non_root = roots != values
    return pa.record_batch({"high": values[is_non_root], "low": roots[is_non_root]})


def _find_close_pairs(
    members: np.ndarray, sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-bucket index pairs within `radius`, one offset at a time across all buckets."""
    bits = members.view(np.uint64)
    left = np.arange(len(members))
    remaining_in_bucket = np.repeat(np.cumsum(sizes), sizes) - left - 1
    for offset in range(1, sizes.max()):
        left = left[remaining_in_bucket[left] >= offset]
        matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
        yield matches, matches + offset


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left, right = (
            np.maximum(left, right)[is_disjoint],
            np.minimum(left, right)[is_disjoint],
        )
        np.minimum.at(parents, left, right)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[nodes] = roots = ancestors
    return roots
