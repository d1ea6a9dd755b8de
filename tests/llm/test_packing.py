import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_row_multiset, collect_rows
from tillstream.llm.packing import (
    CREDITS_PER_TOKEN,
    DeficitRoundRobin,
    assemble_sequences,
    pack_mixture,
)
from tillstream.llm.plans import packed_pieces
from tillstream.llm.tokenizing import get_tokenizer_path


@cache
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


def encode_with_eos(text):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 1]


def validate_and_sort_pieces(pieces, window):
    """Return the pieces in schedule order, asserting that they fill each sequence contiguously."""
    pieces = sorted(
        pieces.toArrow().to_pylist(), key=lambda p: (p["sequence_id"], p["offset"])
    )
    position = 0
    for piece in pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, window)
        assert 0 < piece["length"] <= window - piece["offset"]
        position += piece["length"]
    return pieces


def reference_round_robin(quanta, backlog):
    """Run sequential deficit round robin and return each token's queue index in schedule order."""
    remaining = list(backlog)
    deficits = [0] * len(backlog)
    schedule = []
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while remaining[queue] and deficits[queue] >= CREDITS_PER_TOKEN:
                schedule.append(queue)
                remaining[queue] -= 1
                deficits[queue] -= CREDITS_PER_TOKEN
    return schedule


@pytest.mark.parametrize("weights", [(0.5, 0.3, 0.2), (0.98, 0.01, 0.01)])
def test_partitioned_packing_matches_sequential_schedule(spark, weights):
    rows = [(n, prose(n, 5 + n), "xx", "abc"[n % 3]) for n in range(60)]
    docs_df = make_documents_df(spark, rows).repartition(5)
    packed_df = pack_mixture(
        docs_df, get_tokenizer_path(), window=32, weights=dict(zip("ab", weights))
    )
    backlog = [
        sum(len(encode_with_eos(row[1])) for row in rows if row[3] == source)
        for source in "abc"
    ]
    expected = reference_round_robin(
        DeficitRoundRobin.sharing(32, weights, backlog).quanta, backlog
    )
    pieces = validate_and_sort_pieces(packed_df, 32)
    assert [
        "abc".index(p["source"]) for p in pieces for _ in range(p["length"])
    ] == expected


@pytest.mark.parametrize("small_sources", [100, 200])
def test_tracks_deficit_per_small_source(spark, small_keys_are_hot, small_sources):
    rows = [
        (n, prose(n, 5 + n % 9), "xx", f"s{n % small_sources:03}") for n in range(400)
    ]
    rows += [(n, prose(n, 300), "xx", "hot") for n in range(400, 420)] + [
        (420, "a b", "xx", None)
    ]
    tokens_by_doc = {row[0]: encode_with_eos(row[1]) for row in rows}
    backlog = Counter()
    for doc_id, _, _, source in rows:
        backlog[source] += len(tokens_by_doc[doc_id])
    sources = [*sorted(backlog.keys() - {None}), None]
    sizes = [backlog[source] for source in sources]
    expected_schedule = reference_round_robin(
        DeficitRoundRobin.sharing(256, sizes, sizes).quanta, sizes
    )
    docs_df = make_documents_df(spark, rows).repartition(5)
    pieces = validate_and_sort_pieces(
        pack_mixture(docs_df, get_tokenizer_path(), window=256), 256
    )
    assert [
        sources.index(p["source"]) for p in pieces for _ in range(p["length"])
    ] == expected_schedule
    reassembled = defaultdict(list)
    for piece in pieces:
        assert piece["start"] == len(reassembled[piece["doc_id"]])
        reassembled[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert reassembled == tokens_by_doc


def test_schedule_is_exact_after_trillions_of_tokens():
    schedule = DeficitRoundRobin.sharing(2048, [1, 2], [10**13, 2 * 10**13])
    queue = np.array([1])
    token_index = np.array([19 * 10**12 + 7])
    turn_start, turn_length = schedule.turn(
        queue, rounds := schedule.round_of(queue, token_index)
    )
    assert turn_start <= token_index < turn_start + turn_length
    assert turn_start == int(rounds[0]) * int(schedule.quanta[1]) // CREDITS_PER_TOKEN


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    packed_df = pack_mixture(docs_df, get_tokenizer_path(), window=64)
    pieces = validate_and_sort_pieces(packed_df, 64)
    tokens_per_piece = [np.frombuffer(piece["ids"], "<u4").tolist() for piece in pieces]
    actual = Counter(
        (piece["doc_id"], *indexed_token)
        for piece, tokens in zip(pieces, tokens_per_piece)
        for indexed_token in enumerate(tokens, piece["start"])
    )
    expected = (
        (row[0], *indexed_token)
        for row in rows
        for indexed_token in enumerate(encode_with_eos(row[1]))
    )
    assert actual == Counter(expected)

    sequences_df = assemble_sequences(packed_df, window=64, pad_id=7).orderBy(
        "sequence_id"
    )
    all_tokens = [token for tokens in tokens_per_piece for token in tokens]
    padded_tokens = [
        token
        for (tokens,) in collect_rows(sequences_df, "input_ids")
        for token in tokens
    ]
    assert padded_tokens == all_tokens + [7] * (-len(all_tokens) % 64)


def test_result_is_independent_of_partitioning(
    spark, small_keys_are_hot, plain_shuffles
):
    docs_df = make_documents_df(
        spark, [(n, prose(n, 2000), "xx", f"s{n % 5 % 3}") for n in range(120)]
    )
    baseline_df, repartitioned_df = (
        pack_mixture(df, get_tokenizer_path())
        for df in (docs_df, docs_df.repartition(7))
    )
    assert collect_row_multiset(baseline_df) == collect_row_multiset(repartitioned_df)
    validate_and_sort_pieces(repartitioned_df, 2048)


def test_empty_input_returns_no_sequences(spark):
    assert (
        collect_rows(
            assemble_sequences(
                pack_mixture(make_documents_df(spark, []), get_tokenizer_path())
            )
        )
        == []
    )


def test_rejects_weights_that_starve_unlisted_sources(spark):
    with pytest.raises(ValueError, match="no share for other sources"):
        pack_mixture(
            make_documents_df(spark, make_edge_case_rows(5)),
            get_tokenizer_path(),
            weights={"web": 1.0},
        )


def test_stored_documents_are_fully_packed_and_windows_match_mixture(spark, data_dir):
    pieces = validate_and_sort_pieces(packed_pieces(spark, f"{data_dir}/sf0.001"), 2048)
    tokens_by_doc = {
        d["doc_id"]: encode_with_eos(d["text"])
        for d in read_stored_rows(data_dir, "documents", "sf0.001")
    }
    doc_offsets = Counter()
    window_counts = defaultdict(Counter)
    source_totals = Counter()
    for piece in pieces:
        tokens, start, length = (
            tokens_by_doc[piece["doc_id"]],
            piece["start"],
            piece["length"],
        )
        assert (start, piece["doc_tokens"]) == (
            doc_offsets[piece["doc_id"]],
            len(tokens),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(tokens[start : start + length], "<u4")
        )
        doc_offsets[piece["doc_id"]] += length
        window_counts[piece["sequence_id"]][piece["source"]] += length
        source_totals[piece["source"]] += length
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    for source, token_count in source_totals.most_common(10):
        target = 2048 * token_count / source_totals.total()
        assert all(
            abs(window_counts[n][source] - target) < 16
            for n in range(len(window_counts) - 1)
        )
