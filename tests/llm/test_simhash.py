import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    reference_split_words,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_row_multiset, make_df, collect_rows
from tillstream.llm.plans import simhash_groups
from tillstream.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)

UINT64_MASK = (1 << 64) - 1


def reference_simhash(text):
    words = reference_split_words(text)
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_close_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= 4
    ]


def expected_group_rows(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_connected_components(
        fingerprints, brute_force_close_pairs(fingerprints)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            n
            for n, other in doc_fingerprints
            if other in components[fingerprint] and n is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_masks_cover_all_differences_within_radius(radius):
    positions = np.array(list(combinations(range(64), radius)))
    differences = np.bitwise_or.reduce(np.int64(1) << positions, axis=1)
    masks = covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()


def test_nested_masks_narrow_bucket_and_preserve_coverage():
    parent_mask = int(covering_masks(4)[0])
    masks = covering_masks(4, parent_mask).tolist()
    assert all(mask & parent_mask == parent_mask != mask for mask in masks)
    for bits in combinations(
        [1 << bit for bit in range(64) if not parent_mask >> bit & 1], 4
    ):
        assert any(not sum(bits) & mask for mask in masks)


@pytest.mark.parametrize("bucket_size", [24, 1024])
def test_bucket_splitting_preserves_connectivity_of_dense_cluster(spark, bucket_size):
    rng = random.Random(3)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(36), rng.randint(1, 7)))
        for _ in range(500)
    ]
    fingerprints = {-0x123456789ABCDEF ^ mask for mask in flip_masks}
    edges = collect_rows(
        find_spanning_edges(
            make_df(spark, "fingerprint BIGINT", zip(fingerprints)), 4, bucket_size
        )
    )
    expected = reference_connected_components(
        fingerprints, brute_force_close_pairs(fingerprints)
    )
    assert reference_connected_components(fingerprints, edges) == expected
    assert 100 < max(map(len, expected.values())) < len(fingerprints)


def test_edge_case_rows_match_brute_force(spark):
    rows = make_edge_case_rows(5000)
    actual = collect_rows(
        find_near_duplicate_groups(
            with_conflicting_columns(make_documents_df(spark, rows))
        )
    )
    unsigned_rows = [
        (doc_id, fingerprint & UINT64_MASK, group_id)
        for doc_id, fingerprint, group_id in actual
    ]
    assert sorted(unsigned_rows, key=repr) == sorted(
        expected_group_rows(rows), key=repr
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(
    spark, small_keys_are_hot, plain_shuffles
):
    text = prose(1, 2000)
    near_duplicates = [
        (200 + n, text.upper() if n % 2 else f"{text} end", "xx", "web")
        for n in range(40)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows(50) + near_duplicates)
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_row_multiset(deduped_df, "doc_id") == {
        (n,): 1 for n in (0, 3, 4, 5, 6, 7, 8, 100, 101, None, 200)
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(drop_near_duplicates(make_documents_df(spark, []))) == []


def test_stored_documents_match_brute_force(spark, data_dir):
    rows = [
        (d["doc_id"], d["text"])
        for d in read_stored_rows(data_dir, "documents", "sf0.001")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected_group_rows(rows)
    ]
    assert sorted(collect_rows(simhash_groups(spark, f"{data_dir}/sf0.001"))) == sorted(
        expected
    )
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
