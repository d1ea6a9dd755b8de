"""Exchange clustering: find word classes that maximise the likelihood of a class bigram model.

Bigram counts stay distributed in Spark, with one row per block of terms. In each pass, tasks find
the class that most improves the likelihood for each of their terms, and all moves are applied at
once (Uszkoreit and Brants, 2008). A pass that lowers the likelihood is rolled back, and fewer terms
move in the next. The only per-term state shared by tasks is the class assignment: one byte per
term, for up to 256 classes.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from tillstream.llm.batches import (
    BatchIterator,
    compress_array,
    decompress_array,
    map_batches,
)
from tillstream.scratch import materialize
from tillstream.session import get_shuffle_partitions

# Sentinel term that separates texts. It is the only member of the class with the same ID.
BOUNDARY_TERM = 0

# Sorted packed pairs (term in the high 32 bits, neighbour in the low 32 bits) and their counts.
_PairCounts = tuple[np.ndarray, np.ndarray]
_NEIGHBOUR_SCHEMA = "block INT, before BINARY, after BINARY"
_TOKENS_PER_BLOCK = 1 << 18
_BLOCKS_PER_TASK = 4
_TERM_BATCH_SIZE = 1 << 11
_MAX_PENDING_BIGRAMS = 1 << 22
_TOKENS_PER_MERGE = 1000 * _MAX_PENDING_BIGRAMS
_MIN_GAIN_PER_TOKEN = 1e-3


@dataclass(frozen=True)
class WordClasses:
    """The term-to-class assignment and the class bigram count matrix."""

    of_term: np.ndarray
    bigrams: np.ndarray

    @property
    def log_likelihood(self) -> float:
        """The corpus log-likelihood, up to a constant that is independent of the assignment."""
        return (
            _x_log_x(self.bigrams).sum() - 2 * _x_log_x(self.bigrams.sum(axis=1)).sum()
        )


def count_neighbours(
    texts: DataFrame,
    encode_terms: Callable[[BatchIterator], Iterator[np.ndarray]],
    tokens: int,
) -> DataFrame:
    """Count each term's immediate left and right neighbours, returning one row per block of terms.

    `encode_terms` converts batches of `texts` to term arrays, ending each text with
    `BOUNDARY_TERM`. Tasks pre-aggregate their bigrams, so frequent words produce no extra rows.
    The token count `tokens` determines the number of blocks and how many tasks merge each block.
    """
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    num_blocks = max(_BLOCKS_PER_TASK * num_partitions, tokens // _TOKENS_PER_BLOCK)

    def count_partition(batches: BatchIterator) -> BatchIterator:
        for terms in _coalesce_arrays(encode_terms(batches), _MAX_PENDING_BIGRAMS):
            # Every text ends with the boundary term, so rolling also puts one before the first text.
            before, after = (
                _count_pairs(terms, np.roll(terms, shift), num_blocks)
                for shift in (1, -1)
            )
            yield _build_neighbour_batch(
                list(before), list(before.values()), list(after.values())
            )

    partial_counts_df = map_batches(texts, count_partition, _NEIGHBOUR_SCHEMA)
    if (num_salts := tokens // _TOKENS_PER_MERGE) > 1:
        partial_counts_df = _merge(
            partial_counts_df.repartition(
                "block", pmod(F.hash("before", "after"), num_salts)
            )
        )
    return materialize(_merge(partial_counts_df.repartition("block")))


def fit_word_classes(
    neighbours_df: DataFrame, num_terms: int, classes: int, passes: int
) -> WordClasses:
    """Cluster terms into classes, in at most `passes` passes over the `count_neighbours` output."""
    if classes < 2:
        raise ValueError(f"the boundary and the words need two classes, got {classes}")
    round_robin_assignment = np.concatenate(
        [[BOUNDARY_TERM], 1 + np.arange(num_terms - 1) % (classes - 1)]
    )
    best_model = _count_class_bigrams(
        neighbours_df,
        round_robin_assignment.astype(np.min_scalar_type(classes - 1)),
        classes,
    )
    rng, move_fraction = np.random.default_rng(0), 0.7
    for _ in range(passes):
        move_mask = rng.random(num_terms) < move_fraction
        candidate_model = _count_class_bigrams(
            neighbours_df,
            _reassign_terms(neighbours_df, best_model, move_mask),
            classes,
        )
        gain = candidate_model.log_likelihood - best_model.log_likelihood
        if gain < 0:
            move_fraction /= 2
            continue
        best_model = candidate_model
        if gain <= _MIN_GAIN_PER_TOKEN * best_model.bigrams.sum():
            break
    return best_model


def find_best_class(
    term: int, neighbours: np.ndarray, counts: np.ndarray, model: WordClasses
) -> int:
    """Return the class for `term` that maximises the likelihood, with all other terms held fixed.

    Each neighbour is encoded as twice its term ID, plus one if it follows `term`.
    """
    pairs = _pack_pairs(np.full(len(neighbours), term), neighbours >> 1)
    sides = (
        (pairs[neighbours & 1 == side], counts[neighbours & 1 == side])
        for side in (0, 1)
    )
    return int(_find_best_classes(_build_contexts(*sides, model), model)[0])


def _build_contexts(
    before: _PairCounts, after: _PairCounts, model: WordClasses
) -> np.ndarray:
    """Build one row per term: its ID, self-bigram count, and left and right class counts."""
    num_classes, class_counts = len(model.bigrams), []
    for pairs, counts in (before, after):
        terms, neighbours = _unpack_pairs(pairs)
        is_first = _run_start_mask(terms)
        is_self_bigram = terms == neighbours
        row_indices = np.cumsum(is_first) - 1
        num_rows = row_indices[-1] + 1
        cells = row_indices * num_classes + model.of_term[neighbours]
        class_counts.append(
            np.bincount(
                cells, counts * ~is_self_bigram, num_rows * num_classes
            ).reshape(num_rows, -1)
        )
    self_counts = np.bincount(
        row_indices[is_self_bigram], counts[is_self_bigram], num_rows
    )
    return np.column_stack([terms[is_first], self_counts, *class_counts])


def _find_best_classes(contexts: np.ndarray, model: WordClasses) -> np.ndarray:
    """Vectorised `find_best_class` over the rows of `_build_contexts`.

    Each class is scored by the likelihood gain from adding the term to that class without it.
    """
    bigrams = model.bigrams
    class_totals = model.bigrams.sum(axis=1)
    row_indices = np.arange(len(contexts))
    current_class = model.of_term[contexts[:, 0].astype(np.int64)]
    self_counts, (before, after) = contexts[:, 1:2], np.hsplit(contexts[:, 2:], 2)
    term_counts = after.sum(axis=1, keepdims=True) + self_counts
    within_class_counts = before + after + self_counts

    gains = _x_log_x_delta(
        bigrams.diagonal(), within_class_counts
    ) - 2 * _x_log_x_delta(class_totals, term_counts)
    current_gain = 2 * _x_log_x_delta(class_totals[current_class], -term_counts[:, 0])
    current_gain -= _x_log_x_delta(
        bigrams[current_class, current_class],
        -within_class_counts[row_indices, current_class],
    )
    for matrix, side_counts, opposite_counts in (
        (bigrams, after, before),
        (bigrams.T, before, after),
    ):
        # Cells shared with the term's current class already include its opposite-side counts.
        gains += _x_log_x_delta(
            matrix.T[current_class] - opposite_counts,
            side_counts[row_indices, current_class][:, None],
        )
        side_counts = side_counts.copy()
        side_counts[row_indices, current_class] = 0
        current_gain -= _x_log_x_delta(matrix[current_class], -side_counts).sum(axis=1)
        for neighbour_class in range(len(bigrams)):
            unique_counts, inverse = np.unique(
                side_counts[:, neighbour_class], return_inverse=True
            )
            deltas = _x_log_x_delta(matrix[:, neighbour_class], unique_counts[:, None])
            deltas[:, neighbour_class] = 0
            gains += deltas[inverse]
    gains[row_indices, current_class] = current_gain
    gains[:, BOUNDARY_TERM] = -np.inf
    return np.where(
        gains.max(axis=1) > current_gain + 1e-6, gains.argmax(axis=1), current_class
    )


def _reassign_terms(
    neighbours_df: DataFrame, model: WordClasses, move_mask: np.ndarray
) -> np.ndarray:
    broadcast_state = neighbours_df.sparkSession.sparkContext.broadcast(
        (model, np.packbits(move_mask))
    )

    def find_moves(batches: BatchIterator) -> BatchIterator:
        current_model, packed_mask = broadcast_state.value
        is_movable = np.unpackbits(packed_mask).view(bool)
        is_movable[BOUNDARY_TERM] = False
        block_contexts = (
            _build_contexts(before, after, current_model)
            for _, before, after in _iter_decoded_rows(batches)
        )
        movable_contexts = (
            contexts[is_movable[contexts[:, 0].astype(np.int64)]]
            for contexts in block_contexts
        )
        for contexts in _coalesce_arrays(movable_contexts, _TERM_BATCH_SIZE):
            terms = contexts[:, 0].astype(np.int32)
            best_classes = _find_best_classes(contexts, current_model)
            is_changed = best_classes != current_model.of_term[terms]
            yield pa.record_batch(
                {
                    "term": terms[is_changed],
                    "class": best_classes[is_changed].astype(np.int32),
                }
            )

    moves = map_batches(neighbours_df, find_moves, "term INT, class INT").toArrow()
    broadcast_state.destroy()
    assignment = model.of_term.copy()
    assignment[moves["term"].to_numpy()] = moves["class"].to_numpy()
    return assignment


def _count_class_bigrams(
    neighbours_df: DataFrame, assignment: np.ndarray, classes: int
) -> WordClasses:
    broadcast_assignment = neighbours_df.sparkSession.sparkContext.broadcast(assignment)

    def count_partition(batches: BatchIterator) -> BatchIterator:
        bigrams = np.zeros(classes * classes)
        for _, (pairs, counts) in _iter_decoded_rows(batches):
            left_classes, right_classes = (
                broadcast_assignment.value[terms] for terms in _unpack_pairs(pairs)
            )
            bigrams += np.bincount(
                left_classes.astype(np.int64) * classes + right_classes,
                counts,
                len(bigrams),
            )
        cells = np.flatnonzero(bigrams)
        yield pa.record_batch({"cell": cells, "count": bigrams[cells]})

    partial_counts_df = map_batches(
        neighbours_df.drop("before"), count_partition, "cell BIGINT, count DOUBLE"
    )
    totals = np.zeros(classes * classes)
    for cell, bigram_count in partial_counts_df.groupBy("cell").sum("count").collect():
        totals[cell] = bigram_count
    broadcast_assignment.destroy()
    return WordClasses(assignment, totals.reshape(classes, classes))


def _merge(rows: DataFrame) -> DataFrame:
    """Sum counts by block within each partition, holding one block in memory at a time."""

    def merge_partition(batches: BatchIterator) -> BatchIterator:
        for block, block_rows in groupby(_iter_decoded_rows(batches), itemgetter(0)):
            pending, size = [], 0
            for _, before, after in block_rows:
                pending.append((before, after))
                if (
                    size := size + len(before[0]) + len(after[0])
                ) >= _MAX_PENDING_BIGRAMS:
                    pending, size = [tuple(map(_merge_pair_counts, zip(*pending)))], 0
            yield _build_neighbour_batch(
                [block],
                *(
                    [_encode_pair_counts(*_merge_pair_counts(side))]
                    for side in zip(*pending)
                ),
            )

    return map_batches(
        rows.sortWithinPartitions("block"), merge_partition, _NEIGHBOUR_SCHEMA
    )


def _merge_pair_counts(parts: Iterable[_PairCounts]) -> _PairCounts:
    pairs, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(pairs, kind="stable")
    run_starts = np.flatnonzero(_run_start_mask(pairs[order]))
    return pairs[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _count_pairs(
    terms: np.ndarray, neighbours: np.ndarray, blocks: int
) -> dict[int, bytes]:
    """Return the encoded pair counts of each non-empty block, ordered by block ID."""
    pairs, counts = np.unique(_pack_pairs(terms, neighbours), return_counts=True)
    block_ids = (_unpack_pairs(pairs)[0] % blocks).astype(np.min_scalar_type(blocks))
    order = np.argsort(block_ids, kind="stable")
    groups = np.split(order, np.flatnonzero(_run_start_mask(block_ids[order]))[1:])
    return {
        int(block_ids[group[0]]): _encode_pair_counts(pairs[group], counts[group])
        for group in groups
    }


def _coalesce_arrays(
    arrays: Iterable[np.ndarray], min_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate arrays into chunks of at least `min_rows` rows. The last may be smaller."""
    pending, size = [], 0
    for array in arrays:
        pending.append(array)
        if (size := size + len(array)) >= min_rows:
            yield np.concatenate(pending)
            pending, size = [], 0
    if size:
        yield np.concatenate(pending)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])


def _pack_pairs(terms: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    return terms.astype("<i8") << 32 | neighbours


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF


def _encode_pair_counts(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    return compress_array(np.concatenate([pairs[:1], np.diff(pairs), counts]), "<i8")


def _decode_pair_counts(data: bytes) -> _PairCounts:
    deltas, counts = decompress_array(data, "<i8").reshape(2, -1)
    return np.cumsum(deltas), counts


def _build_neighbour_batch(blocks, before, after) -> pa.RecordBatch:
    blocks = np.asarray(blocks, np.int32)
    return pa.record_batch({"block": blocks, "before": before, "after": after})


def _iter_decoded_rows(batches: BatchIterator) -> Iterator[tuple]:
    """Yield each row's block ID and the decoded pair counts of each side present in the batch."""
    for batch in batches:
        for block, *sides in zip(*batch.columns):
            yield block.as_py(), *(_decode_pair_counts(side.as_py()) for side in sides)


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
