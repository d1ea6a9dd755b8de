"""Pack documents into training sequences that each follow a target mixture of sources.

Each source has a token queue made of its shuffled, concatenated documents. Queues are scheduled
with deficit round-robin: in each round a queue is credited its share of one window, emits as many
whole tokens as its credit allows, and carries the remainder over as its deficit. The interleaved
token stream is then split into windows.

A queue's deficit depends only on the round number, so each task can resume the schedule from its
documents' queue offsets and the result matches a sequential run. With many sources, the queues are
kept in a DataFrame and a cumulative sum over their turns produces the same schedule.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    expr,
    get,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from tillstream.llm.batches import (
    BatchIterator,
    map_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_binary_array,
    concat_ranges,
    slice_by_size,
    chunk_text_batches,
    unpack_binary_array,
)
from tillstream.llm.tokenizing import CHUNK_BYTES, broadcast_encoder
from tillstream.operators.ordered import with_lookbacks, with_row_number, sum_before
from tillstream.operators.skew import salted_join
from tillstream.scratch import materialize, materialize_with_metrics

# Fixed-point scale for credits, which keeps all scheduling arithmetic exact.
CREDITS_PER_TOKEN = 1 << 20

# Above this many sources, a join replaces the in-memory schedule. Token placement is unaffected.
_MAX_IN_MEMORY_QUEUES = 128
_TOKENS_PER_BUCKET = 1 << 15
_TOKENS_PER_CHUNK = 1 << 20

_PIECES_SCHEMA = """doc_id BIGINT, source STRING, start BIGINT, length BIGINT, doc_tokens BIGINT,
    sequence_id BIGINT, offset BIGINT, ids BINARY"""
_TURNS_SCHEMA = """doc_id BIGINT, source STRING, start BIGINT, length BIGINT, doc_tokens BIGINT,
    round BIGINT, queue BIGINT, ahead BIGINT, ids BINARY"""


def pack_mixture(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    window: int = 2048,
    end_id: int = 1,
    weights: Mapping[str, float] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Tokenize (`doc_id`, `source`, `text`) rows and split them into pieces assigned to sequences.

    Args:
        tokenizer_path: Path to a `tokenizers` JSON file.
        window: Sequence length in tokens. Only the final sequence can be shorter.
        end_id: End-of-document token id appended to each document.
        weights: Target fraction of each window for each listed source. Unlisted sources share one
            queue with the remaining weight. When a queue is exhausted, its share is redistributed
            proportionally. By default each source, however small, gets its own queue weighted by
            its token count, so the mixture stays constant through the last sequence.
        seed: Seed for shuffling documents within each queue.

    Returns one row per piece: `doc_id`, `source`, `start` and `length` within the document's
    `doc_tokens` tokens, `sequence_id`, `offset` in that sequence, and `ids` as little-endian 32-bit
    integers. Every token is in exactly one piece, regardless of how `docs` is partitioned.

    Null or empty text yields only `end_id`, and long documents span multiple sequences. A null
    source goes to the shared queue. Duplicate rows and rows with a null id are packed normally.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 1 <= window <= 4 * CREDITS_PER_TOKEN:
        raise ValueError(
            f"a window holds 1 to {4 * CREDITS_PER_TOKEN} tokens, got {window}"
        )
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    token_dtype = (
        "<u2" if max(encoder().vocabulary_size, end_id + 1) <= 1 << 16 else "<u4"
    )

    def tokenize(batches: BatchIterator) -> BatchIterator:
        for chunk in chunk_text_batches(batches, CHUNK_BYTES):
            ids, offsets = encoder().encode(chunk["text"])
            ids = np.insert(ids.astype(token_dtype), offsets[1:], end_id)
            lengths = np.diff(offsets) + 1
            columns = [
                chunk["doc_id"],
                chunk["source"],
                lengths,
                pack_binary_array(ids, lengths_to_offsets(lengths)),
            ]
            yield pa.record_batch(columns, ["doc_id", "source", "doc_tokens", "ids"])

    texts = docs.selectExpr("bigint(doc_id)", "string(source)", "string(text)")
    tokenized, metrics = materialize_with_metrics(
        map_batches(
            texts, tokenize, "doc_id LONG, source STRING, doc_tokens LONG, ids BINARY"
        ),
        expr("coalesce(sum(doc_tokens), 0) AS tokens"),
    )
    source_sizes = tokenized.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    queues = _plan_queues(source_sizes, metrics["tokens"], weights)
    if queues is None:
        queued_docs = _add_queue_offsets(
            _assign_queues_by_join(tokenized, source_sizes), seed
        )
        return _schedule_joined_queues(
            queued_docs, metrics["tokens"], window, token_dtype
        )
    schedule = DeficitRoundRobin.sharing(
        window, [queue.weight for queue in queues], [queue.tokens for queue in queues]
    )

    def generate_pieces(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["doc_tokens"].to_numpy(), _TOKENS_PER_CHUNK
            ):
                runs = _compute_contiguous_runs(batch[row_slice], schedule)
                yield _split_into_pieces(batch[row_slice], runs, window, token_dtype)

    return map_batches(
        _add_queue_offsets(_assign_queues(tokenized, queues), seed),
        generate_pieces,
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, *, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from `pack_mixture` into one row per `sequence_id`.

    `input_ids` is padded to `window`. `doc_ids` and `lengths` list the pieces in order, for use
    in building an attention mask.
    """

    def pad_sequences(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            ids, offsets = unpack_binary_array(batch["ids"], "<i4")
            starts = np.arange(len(batch) + 1, dtype=np.int32) * window
            padded = np.full(starts[-1], pad_id, np.int32)
            padded[concat_ranges(starts[:-1], np.diff(offsets))] = ids
            input_ids = pa.ListArray.from_arrays(starts, padded)
            yield batch.drop_columns("ids").append_column("input_ids", input_ids)

    sequences = (
        pieces.groupBy("sequence_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts"
            )
        )
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
            "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
        )
    )
    schema = "sequence_id LONG, doc_ids ARRAY<LONG>, lengths ARRAY<LONG>, input_ids ARRAY<INT>"
    return map_batches(sequences, pad_sequences, schema)


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Deficit round-robin schedule for queues of known length, with random access to any round.

    Attributes:
        quanta: Credit added to each queue per round, in units of 1/`CREDITS_PER_TOKEN` tokens.
        backlog: Initial number of tokens in each queue.
    """

    quanta: np.ndarray
    backlog: np.ndarray

    @classmethod
    def sharing(
        cls, window: int, weights: Sequence[float], backlog: Sequence[int]
    ) -> Self:
        """Build a schedule in which each round fills one window, split according to `weights`."""
        quanta = [_compute_quantum(window, weight, sum(weights)) for weight in weights]
        return cls(np.array(quanta, np.int64), np.array(backlog, np.int64))

    def carried_into(
        self, queue: np.ndarray, rounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of tokens a queue emitted before a round, and its carried deficit."""
        whole, fraction = np.divmod(self.quanta[queue], CREDITS_PER_TOKEN)
        accrued_tokens, deficit = np.divmod(rounds * fraction, CREDITS_PER_TOKEN)
        return np.minimum(rounds * whole + accrued_tokens, self.backlog[queue]), deficit

    def turn(
        self, queue: np.ndarray, rounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the queue offset and token count of a queue's turn in the given round."""
        turn_start, deficit = self.carried_into(queue, rounds)
        return turn_start, np.minimum(
            (deficit + self.quanta[queue]) // CREDITS_PER_TOKEN,
            self.backlog[queue] - turn_start,
        )

    def served_before(self, queue: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return the total number of tokens emitted by all queues before the given turn."""
        served = np.zeros_like(rounds)
        for other_queue in range(len(self.quanta)):
            turn_start, turn_length = self.turn(other_queue, rounds)
            served += turn_start + turn_length * (other_queue < queue)
        return served

    def round_of(self, queue: np.ndarray, token_offset: np.ndarray) -> np.ndarray:
        """Return the round in which a queue emits the token at `token_offset`."""
        quantum = self.quanta[queue]
        cycles, remainder = np.divmod(token_offset + 1, quantum)
        return (
            cycles * CREDITS_PER_TOKEN + (remainder * CREDITS_PER_TOKEN - 1) // quantum
        )


class _Queue(NamedTuple):
    source: str | None
    weight: float
    tokens: int


def _compute_quantum(window: int, weight: float, total_weight: float) -> int:
    return math.ceil(window * CREDITS_PER_TOKEN * weight / total_weight)


def _plan_queues(
    source_sizes: DataFrame, total_tokens: int, weights: Mapping[str, float] | None
) -> list[_Queue] | None:
    """Return the non-empty queues, shared queue last, or None if too many to keep in memory."""
    if weights is None:
        tokens_by_source = dict(source_sizes.dropna().take(_MAX_IN_MEMORY_QUEUES + 1))
        if len(tokens_by_source) > _MAX_IN_MEMORY_QUEUES:
            return None
        weights, shared_weight = tokens_by_source, total_tokens - sum(
            tokens_by_source.values()
        )
    else:
        tokens_by_source = dict(
            source_sizes.filter(col("source").isin(*weights)).collect()
        )
        shared_weight = round(1 - sum(weights.values()), 9)
    queues = [
        _Queue(source, weights[source], tokens_by_source[source])
        for source in sorted(tokens_by_source)
    ]
    if shared_tokens := total_tokens - sum(tokens_by_source.values()):
        queues.append(_Queue(None, shared_weight, shared_tokens))
    for queue in queues:
        if queue.weight <= 0:
            raise ValueError(
                f"the weights leave no share for {queue.source or 'other sources'}"
            )
    return queues


def _assign_queues(tokenized: DataFrame, queues: Sequence[_Queue]) -> DataFrame:
    """Add each document's `queue` index and that queue's total `tokens`."""

    def lookup_by_source(values: list[int]) -> Column:
        sources = lit([queue.source for queue in queues]).cast("array<string>")
        source_index = array_position(sources, col("source")).cast("int") - 1
        value_array = lit(values).cast("array<bigint>")
        return coalesce(
            get(value_array, source_index), get(value_array, len(values) - 1)
        )

    queue_ids = list(range(len(queues)))
    token_counts = [queue.tokens for queue in queues]
    return tokenized.withColumns(
        {"queue": lookup_by_source(queue_ids), "tokens": lookup_by_source(token_counts)}
    )


def _assign_queues_by_join(tokenized: DataFrame, source_sizes: DataFrame) -> DataFrame:
    """Like `_assign_queues`, but use a join, with one queue per row of `source_sizes`."""
    # The join key is never null and sorts in the same order as `_plan_queues`.
    join_key = expr("coalesce('0' || source, '1')")
    keyed_sizes = materialize(source_sizes.select(join_key.alias("name"), "tokens"))
    queues = materialize(with_row_number(keyed_sizes, [], ["name"], "queue"))
    return salted_join(tokenized.withColumn("name", join_key), queues, ["name"]).drop(
        "name"
    )


def _add_queue_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Add `ahead`, the token offset of each document within its `queue`.

    Each queue is hashed into buckets of a fixed target size, so no task sorts an entire source.
    """
    doc_hash = xxhash64(lit(seed), "doc_id", "doc_tokens")
    num_buckets = ceil(col("tokens") / _TOKENS_PER_BUCKET)
    bucketed = docs.withColumn("slot", pmod(doc_hash, num_buckets))
    bucket_sizes = materialize(
        bucketed.groupBy("queue", "slot").agg(F.sum("doc_tokens").alias("size"))
    )
    bucket_offsets = with_lookbacks(
        bucket_sizes, ["queue"], ["slot"], ahead=sum_before("size")
    )
    bucket_window = (
        Window.partitionBy("queue", "slot")
        .orderBy(doc_hash, "doc_id", "source", "ids")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    queue_offset = zeroifnull("ahead") + zeroifnull(
        F.sum("doc_tokens").over(bucket_window)
    )
    return bucketed.join(bucket_offsets, ["queue", "slot"]).withColumn(
        "ahead", queue_offset
    )


def _schedule_joined_queues(
    docs: DataFrame, total_tokens: int, window: int, token_dtype: str
) -> DataFrame:
    """Split documents at turn boundaries, then position the turns with a global cumulative sum."""

    def generate_turns(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["doc_tokens"].to_numpy(), _TOKENS_PER_BUCKET
            ):
                yield _split_into_turns(
                    batch[row_slice], total_tokens, window, token_dtype
                )

    def generate_pieces(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["length"].to_numpy(), _TOKENS_PER_CHUNK
            ):
                turns = batch[row_slice]
                run_columns = (
                    turns[name].to_numpy() for name in ("start", "length", "position")
                )
                yield _split_into_pieces(
                    turns, (np.arange(len(turns)), *run_columns), window, token_dtype
                )

    turns = materialize(map_batches(docs, generate_turns, _TURNS_SCHEMA))
    positioned_turns = with_lookbacks(
        turns, [], ["round", "queue", "ahead"], position=sum_before("length")
    )
    return map_batches(
        positioned_turns.fillna(0, "position"), generate_pieces, _PIECES_SCHEMA
    )


def _split_into_turns(
    docs: pa.RecordBatch, total_tokens: int, window: int, token_dtype: str
) -> pa.RecordBatch:
    backlog = docs["tokens"].to_numpy()
    quanta = np.array(
        [_compute_quantum(window, tokens, total_tokens) for tokens in backlog.tolist()]
    )
    per_doc_schedule = DeficitRoundRobin(quanta, backlog)
    doc_idx, rounds, queue_offset, length = _compute_turns(
        docs, np.arange(len(docs)), per_doc_schedule
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "source": docs["source"].take(doc_idx),
            "start": queue_offset - docs["ahead"].to_numpy()[doc_idx],
            "length": length,
            "doc_tokens": docs["doc_tokens"].take(doc_idx),
            "round": rounds,
            "queue": docs["queue"].take(doc_idx),
            "ahead": queue_offset,
            "ids": pack_binary_array(
                unpack_binary_array(docs["ids"], token_dtype)[0],
                lengths_to_offsets(length),
            ),
        }
    )


def _split_into_pieces(
    docs: pa.RecordBatch, runs: tuple[np.ndarray, ...], window: int, token_dtype: str
) -> pa.RecordBatch:
    """Split documents at queue switches and window boundaries."""
    ids, _ = unpack_binary_array(docs["ids"], token_dtype)
    doc_idx, start, length, position = runs
    first_window = position // window
    window_counts = (position + length - 1) // window - first_window + 1
    run_idx = offsets_to_parent_indices(lengths_to_offsets(window_counts))
    sequence_id = concat_ranges(first_window, window_counts)
    piece_start = np.maximum(position[run_idx], sequence_id * window)
    piece_end = np.minimum((position + length)[run_idx], (sequence_id + 1) * window)
    doc_idx = doc_idx[run_idx]
    piece_offsets = lengths_to_offsets(piece_end - piece_start)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "source": docs["source"].take(doc_idx),
            "start": start[run_idx] + piece_start - position[run_idx],
            "length": piece_end - piece_start,
            "doc_tokens": docs["doc_tokens"].take(doc_idx),
            "sequence_id": sequence_id,
            "offset": piece_start - sequence_id * window,
            "ids": pack_binary_array(ids.astype("<u4"), piece_offsets),
        }
    )


def _compute_turns(
    docs: pa.RecordBatch, queue: np.ndarray, schedule: DeficitRoundRobin
) -> tuple[np.ndarray, ...]:
    """Return (document index, round, queue offset, length) for each turn of each document."""
    doc_offset = docs["ahead"].to_numpy()
    doc_length = docs["doc_tokens"].to_numpy()
    first_round = schedule.round_of(queue, doc_offset)
    turn_counts = np.minimum(
        schedule.round_of(queue, doc_offset + doc_length - 1) - first_round + 1,
        doc_length,
    )
    doc_idx = offsets_to_parent_indices(lengths_to_offsets(turn_counts))
    queue = queue[doc_idx]
    # A queue whose quantum is less than one token skips some rounds.
    rounds = np.maximum(
        concat_ranges(first_round, turn_counts),
        schedule.round_of(queue, concat_ranges(doc_offset, turn_counts)),
    )
    turn_start, turn_length = schedule.turn(queue, rounds)
    queue_offset = np.maximum(turn_start, doc_offset[doc_idx])
    return (
        doc_idx,
        rounds,
        queue_offset,
        np.minimum(turn_start + turn_length, (doc_offset + doc_length)[doc_idx])
        - queue_offset,
    )


def _compute_contiguous_runs(
    docs: pa.RecordBatch, schedule: DeficitRoundRobin
) -> tuple[np.ndarray, ...]:
    """Merge each document's adjacent turns into (document index, start, length, position) runs."""
    doc_idx, rounds, queue_offset, length = _compute_turns(
        docs, docs["queue"].to_numpy(), schedule
    )
    queue = docs["queue"].to_numpy()[doc_idx]
    start = queue_offset - docs["ahead"].to_numpy()[doc_idx]
    turn_start, _ = schedule.carried_into(queue, rounds)
    position = schedule.served_before(queue, rounds) + queue_offset - turn_start
    is_contiguous = (doc_idx[1:] == doc_idx[:-1]) & (
        position[1:] == (position + length)[:-1]
    )
    run_starts = np.flatnonzero(np.concatenate([[True], ~is_contiguous]))
    return (
        doc_idx[run_starts],
        start[run_starts],
        np.add.reduceat(length, run_starts),
        position[run_starts],
    )
