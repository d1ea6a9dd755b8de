import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_row_multiset, make_df, collect_rows
from tillstream.llm import decontamination
from tillstream.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tillstream.llm.plans import benchmark_contamination
from tillstream.llm.tiling import find_greedy_tiles

# Synthetic benchmark item, split into three parts.
ITEM_PARTS = [
    "Which planet of our solar system",
    "has the largest number of known moons",
    "and who was first to observe them?",
]


def make_benchmark_df(spark, rows):
    return make_df(spark, "item_id BIGINT, text STRING", rows)


def reference_split_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def brute_force_tiles(item, text, min_match):
    item, text, tiles = list(item), list(text), []

    def match_length(i, j):
        length = 0
        while i + length < len(item) and j + length < len(text):
            if item[i + length] is None or item[i + length] != text[j + length]:
                break
            length += 1
        return length

    while item and text:
        i, j = max(
            product(range(len(item)), range(len(text))),
            key=lambda pair: match_length(*pair),
        )
        if (length := match_length(i, j)) < min_match:
            break
        item[i : i + length] = text[j : j + length] = [None] * length
        tiles.append((i, j, length))
    return tiles


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.text("ab", max_size=25), st.text("abc", max_size=40), st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, text, min_match):
    assert find_greedy_tiles(item, text, min_match) == brute_force_tiles(
        item, text, min_match
    )


def test_detects_reordered_and_reformatted_item_with_spans(spark):
    text = f"{prose(1, 50)} «{ITEM_PARTS[2].upper()}» é😀 {ITEM_PARTS[0]}\n{prose(2, 40_000)} - {ITEM_PARTS[1]}."
    docs = make_documents_df(
        spark, [(1, text), (2, f"{prose(3, 50)} {ITEM_PARTS[1]} x {ITEM_PARTS[1]}")]
    )
    (overlap,) = find_benchmark_overlaps(
        docs, make_benchmark_df(spark, [(9, " ".join(ITEM_PARTS))])
    ).collect()
    assert (overlap.doc_id, overlap.item_id, overlap.coverage) == (1, 9, 1.0)
    spans = [text[tile.start : tile.end] for tile in sorted(overlap.tiles)]
    assert spans == [ITEM_PARTS[0], ITEM_PARTS[1], ITEM_PARTS[2].upper().rstrip("?")]


@pytest.mark.parametrize("filter_bits", [6, 29])
def test_overlaps_match_brute_force_for_templated_items(
    spark, monkeypatch, small_keys_are_hot, plain_shuffles, filter_bits
):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_BITS", filter_bits)
    rng = random.Random(4)
    template = "which of the following statements is true"
    items = [(n, f"{template} {prose(n, 2 + n)}") for n in range(14)]
    rows = []
    for i in range(40):
        words = rng.choice(items)[1].split()
        split_index = rng.randrange(len(words))
        tail = words[split_index + rng.randrange(3) :]
        head = words[rng.randrange(4) : split_index]
        rows.append((i, " ".join([*tail, prose(-i, 4), *head])))
    expected = {}
    for doc_id, text in rows:
        for item_id, item in items:
            tiles = brute_force_tiles(
                reference_split_words(item), reference_split_words(text), 4
            )
            covered_words = sum(length for _, _, length in tiles)
            if 2 * covered_words >= len(reference_split_words(item)):
                expected[
                    doc_id, item_id, covered_words / len(reference_split_words(item))
                ] = 1
    overlaps_df = find_benchmark_overlaps(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), min_match=4
    )
    assert (
        collect_row_multiset(overlaps_df, "doc_id", "item_id", "coverage") == expected
    )
    assert len(expected) > 30


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [(n, prose(n, 20)) for n in range(1100)]
    text = "\n".join(item for _, item in items)
    overlaps = find_benchmark_overlaps(
        make_documents_df(spark, [(1, text)]), make_benchmark_df(spark, items)
    ).collect()
    matched_spans = [
        (row.item_id, text[tile.start : tile.end])
        for row in overlaps
        for tile in row.tiles
    ]
    assert sorted(matched_spans) == items


def test_duplicate_documents_and_hot_item_do_not_skew_joins(spark, join_shares):
    items = [(n, prose(n, 12)) for n in range(301)]
    duplicate_rows = [(1000 + n, items[0][1]) for n in range(300)]
    two_item_rows = [(n, f"{items[0][1]} and {text}") for n, text in items[1:]]
    overlaps_df = find_benchmark_overlaps(
        make_documents_df(spark, duplicate_rows + two_item_rows),
        make_benchmark_df(spark, items),
    )
    expected = [(n, 0) for n, _ in duplicate_rows + two_item_rows] + [
        (n, n) for n, _ in two_item_rows
    ]
    assert sorted(collect_rows(overlaps_df, "doc_id", "item_id")) == sorted(expected)
    assert max(join_shares[key] for key in ("seed", "item", "suspect")) < 0.25


def test_flag_and_drop_handle_edge_case_rows(spark):
    item = " ".join(ITEM_PARTS)
    cjk_item = "太陽系で最も多くの衛星を持つ惑星"
    items = [
        (5, item),
        (5, item),
        (4, item),
        (None, cjk_item),
        (6, None),
        (7, ""),
        (8, "one"),
    ]
    contaminated_rows = [
        (200, item),
        (200, item),
        (None, item),
        (101, f"問題{cjk_item}は"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows() + contaminated_rows)
    )
    flagged_df = flag_contaminated(docs, make_benchmark_df(spark, items))
    expected = [(row[0], False, 0, None, 0.0) for row in make_edge_case_rows()]
    expected += [(n, True, 2, 4, 1.0) for n in (200, 200, None)] + [
        (101, True, 1, None, 1.0)
    ]
    assert sorted(collect_rows(flagged_df.drop("tiles")), key=repr) == sorted(
        expected, key=repr
    )
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, items))
    assert collect_row_multiset(clean_df) == collect_row_multiset(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    )


def test_empty_inputs_report_no_contamination(spark):
    assert (
        collect_rows(
            flag_contaminated(
                make_documents_df(spark, []),
                make_benchmark_df(spark, [(1, ITEM_PARTS[0])]),
            )
        )
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, ITEM_PARTS[0])]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_flags_stored_documents_containing_benchmark_item(spark, data_dir):
    items = [
        " ".join(reference_split_words(row["text"]))
        for row in read_stored_rows(data_dir, "benchmark")
    ]
    texts = {
        d["doc_id"]: " ".join(reference_split_words(d["text"]))
        for d in read_stored_rows(data_dir, "documents")
    }
    expected = {n: any(item in text for item in items) for n, text in texts.items()}
    flagged_df = benchmark_contamination(spark, f"{data_dir}/sf0.01")
    assert dict(collect_rows(flagged_df, "doc_id", "contaminated")) == expected
    assert any(expected.values())
