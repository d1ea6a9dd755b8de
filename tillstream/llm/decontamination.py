"""Detect benchmark contamination in training documents, including reordered matches.

A seed is the hash of `min_match` consecutive words, and every tile consists of seeds shared by both
texts. A single corpus scan therefore reduces each document to the excerpts whose seeds pass a Bloom
filter of benchmark seeds. A join on seeds produces candidate pairs, and greedy string tiling
computes each pair's actual item coverage. Only excerpts are shuffled, never whole documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    md5,
    posexplode,
    struct,
    to_json,
    unhex,
)

from tillstream.llm.batches import (
    BatchIterator,
    map_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    chunk_text_batches,
)
from tillstream.llm.tiling import find_greedy_tiles
from tillstream.llm.words import (
    HASH_MULTIPLIER,
    all_characters,
    to_code_points,
    lower_case_table,
)
from tillstream.operators.skew import HotKeys, salted_join
from tillstream.scratch import materialize, materialize_with_metrics

# Cap the Bloom filter at 2^29 bits (64 MB). Saturation adds false positives, never false negatives.
_MOST_FILTER_BITS = 29
_FILTER_BITS_PER_SEED = 512
# Seeds shared by more items than this are template text, such as "which of the following is".
_COMMON_SEED_THRESHOLD = 8
# A document's excerpts are read and indexed once per block of this many candidate items.
_ITEMS_PER_BLOCK = 1024

# Kana and Han ideographs are written without spaces, so each character counts as a word.
_UNSPACED_SCRIPT_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)

_CHAR_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TILES_TYPE = "ARRAY<STRUCT<item_word: INT, words: INT, start: BIGINT, end: BIGINT>>"


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = 5,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return (document, item) pairs whose tiles cover at least `min_coverage` of the item.

    Takes (`doc_id`, `text`) and (`item_id`, `text`) rows. A tile is a match of at least `min_match`
    consecutive words. Words are runs of letters and digits; case, punctuation and whitespace are
    ignored. Returns `doc_id`, the row's `text_hash`, `item_id`, `coverage` and `tiles`, longest
    first. Each tile has its first word index in the item (`item_word`), its length (`words`) and
    its code point offsets in the document (`start`, `end`).

    Texts that are null or shorter than `min_match` words never match, and long texts are not
    truncated. Duplicate rows count once, and null ids are treated as regular ids. Other columns
    are ignored. The result is empty if either input is empty.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items, metrics = materialize_with_metrics(
        _compute_item_seeds(benchmark, min_match, min_coverage),
        expr("sum(size(seeds)) AS seeds"),
    )
    seed_filter = _SeedBloomFilter.of(
        items.select(explode("seeds").alias("seed")), metrics["seeds"] or 0
    )
    candidate_docs = materialize(
        _extract_excerpts(docs, seed_filter, min_match).withColumn(
            "suspect", _hash_columns("excerpts")
        )
    )
    # Deduplicate so that documents with identical excerpts, such as copies, are tiled only once.
    unique_excerpts = materialize(
        candidate_docs.select("suspect", "excerpts", "seeds").distinct()
    )
    blocks = _batch_candidate_items(
        materialize(_find_candidate_pairs(unique_excerpts, items, min_match)), items
    )
    verified_pairs = _verify_candidate_pairs(
        blocks.join(unique_excerpts.select("suspect", "excerpts"), "suspect"), min_match
    )
    doc_offsets = candidate_docs.select(
        "doc_id", "text_hash", "suspect", "starts"
    ).distinct()
    doc_tiles_sql = """transform(tiles, tile -> named_struct(
        'item_word', tile.item_word, 'words', tile.words,
        'start', starts[tile.excerpt] + tile.start, 'end', starts[tile.excerpt] + tile.end))"""
    return (
        HotKeys.find(candidate_docs, ["suspect"])
        .join(doc_offsets, verified_pairs)
        .selectExpr(
            "doc_id",
            "text_hash",
            "item_id",
            "coverage",
            f"CAST({doc_tiles_sql} AS {_TILES_TYPE}) AS tiles",
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Flag each row of `docs` using `find_benchmark_overlaps` with the given thresholds.

    Returns `doc_id`, `contaminated`, the number of matched `items`, and the `item_id`, `coverage`
    and `tiles` of the item with the highest coverage. Ties go to the smallest id. Clean rows have
    coverage 0 and a null item.
    """
    best_match = expr(
        "min_by(struct(item_id, coverage, tiles), struct(-coverage, item_id, tiles))"
    )
    matches_by_doc = (
        find_benchmark_overlaps(docs, benchmark, **thresholds)
        .groupBy(struct("doc_id", "text_hash").alias("key"))
        .agg(F.count("*").alias("items"), best_match.alias("best"))
    )
    return (
        docs.select(_row_key().alias("key"))
        .join(matches_by_doc, "key", "left")
        .selectExpr(
            "key.doc_id",
            "items IS NOT NULL AS contaminated",
            "coalesce(items, 0) AS items",
            "best.item_id",
            "coalesce(best.coverage, 0) AS coverage",
            "best.tiles",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Drop the rows of `docs` matched by `find_benchmark_overlaps`, preserving all columns."""
    overlaps = find_benchmark_overlaps(docs, benchmark, **thresholds)
    # Materialize the keys so Spark knows their size and can choose a broadcast or shuffle join.
    contaminated_keys = materialize(
        overlaps.select(struct("doc_id", "text_hash").alias("key")).distinct()
    )
    keyed_docs = docs.select(_row_key().alias("key"), struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "key", "left_anti").select("row.*")


@dataclass(frozen=True)
class _TokenizedTexts:
    """Word boundaries for a batch of texts, as offsets into their concatenated lowercase `points`."""

    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Self:
        code_points, offsets = to_code_points([f"{text} " for text in texts])
        lowercase_table, is_single_char_word = _build_char_lookup_tables()
        code_points = lowercase_table.take(code_points)
        in_word = code_points > 0
        is_joinable = in_word
        if code_points.max(initial=0) >= _UNSPACED_SCRIPT_RANGES[0][0]:
            is_joinable = in_word & ~is_single_char_word.take(code_points)
        continues_word = np.concatenate(
            [[False], is_joinable[1:] & is_joinable[:-1], [False]]
        )
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            code_points, starts, ends, offsets[:-1], np.searchsorted(starts, offsets)
        )

    def spelled(self) -> list[str]:
        """Return the words as strings."""
        text = self.points.tobytes().decode("utf-32-le")
        return [text[start:end] for start, end in zip(self.starts.data, self.ends.data)]

    def seeds(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each `length`-word n-gram within a single text."""
        seed_counts = np.maximum(np.diff(self.first_words) - length + 1, 0)
        seed_starts = concat_ranges(self.first_words[:-1], seed_counts)
        if not len(seed_starts):
            return seed_starts, seed_starts
        # Hash each word by summing its character bigram hashes. Collisions only add candidates.
        prev_points = np.roll(self.points, 1) * (self.points > 0)
        prev_points[self.starts] = 0
        bigram_hashes = (
            prev_points * _CHAR_HASH_MULTIPLIER + self.points
        ) * _CHAR_HASH_MULTIPLIER
        word_hashes = np.add.reduceat(
            bigram_hashes ^ bigram_hashes >> 13, self.starts, dtype=np.uint32
        )
        num_ngrams = len(word_hashes) - length + 1
        hashes = np.zeros(num_ngrams, np.uint64)
        for offset in range(length):
            hashes = (
                hashes ^ hashes >> 29 ^ word_hashes[offset : offset + num_ngrams]
            ) * HASH_MULTIPLIER
        return seed_starts, (hashes ^ hashes >> 29)[seed_starts].view(np.int64)


@cache
def _build_char_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point tables for lowercasing (0 if not alphanumeric) and single-character words."""
    lowercase_table = lower_case_table() * np.char.isalnum(all_characters())
    is_single_char_word = np.zeros(len(lowercase_table), bool)
    for first, last in _UNSPACED_SCRIPT_RANGES:
        is_single_char_word[first : last + 1] = True
    return lowercase_table, is_single_char_word


@dataclass(frozen=True)
class _SeedBloomFilter:
    """A blocked Bloom filter in which each seed sets two bits of one 64-bit cell."""

    cells: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame, count: int) -> Self:
        log2_bits = min(
            math.ceil(math.log2((count + 1) * _FILTER_BITS_PER_SEED)), _MOST_FILTER_BITS
        )
        cells = np.zeros(1 << (log2_bits - 6), np.int64)
        bitmask_sql = (
            "shiftleft(1L, int(seed >> 32 & 63)) | shiftleft(1L, int(seed >> 38 & 63))"
        )
        by_cell = seeds.groupBy(expr(f"int(seed & {len(cells) - 1}) AS cell"))
        cell_masks = by_cell.agg(expr(f"bit_or({bitmask_sql}) AS marks")).toArrow()
        cells[cell_masks["cell"].to_numpy()] = cell_masks["marks"].to_numpy()
        return cls(cells)

    def may_hold(self, seeds: np.ndarray) -> np.ndarray:
        cells = self.cells.take(seeds & (len(self.cells) - 1))
        return (cells >> (seeds >> 32 & 63)) & (cells >> (seeds >> 38 & 63)) & 1 == 1


def _hash_columns(*columns: str) -> Column:
    return unhex(md5(to_json(struct(*columns))))


def _row_key() -> Column:
    """Build a join key that distinguishes rows with the same id but different text."""
    return expr("struct(bigint(doc_id) AS doc_id, xxhash64(string(text)) AS text_hash)")


def _to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _compute_item_seeds(
    benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return each distinct `item` with its ordered `seeds` and the word count `needed` to match."""

    def add_seeds(batches: BatchIterator) -> BatchIterator:
        for chunk in chunk_text_batches(batches):
            tokenized = _TokenizedTexts.of(chunk["text"].to_pylist())
            seed_starts, seeds = tokenized.seeds(min_match)
            required_words = np.ceil(
                np.diff(tokenized.first_words) * min_coverage - 1e-9
            ).astype(np.int64)
            seeds = _to_list_array(
                seeds, np.searchsorted(seed_starts, tokenized.first_words)
            )
            yield chunk.append_column("needed", pa.array(required_words)).append_column(
                "seeds", seeds
            )

    texts = (
        benchmark.selectExpr("bigint(item_id)", "string(text)")
        .dropna(subset="text")
        .distinct()
    )
    items = map_batches(
        texts, add_seeds, "item_id LONG, text STRING, needed LONG, seeds ARRAY<LONG>"
    )
    return items.withColumn("item", _hash_columns("item_id", "text"))


def _extract_excerpts(
    docs: DataFrame, seed_filter: _SeedBloomFilter, min_match: int
) -> DataFrame:
    """Extract each document's text spans covered by `seeds` that pass the Bloom filter."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(seed_filter)

    def extract_batches(batches: BatchIterator) -> BatchIterator:
        for chunk in chunk_text_batches(batches, 1 << 18):
            texts = chunk["text"].fill_null("").to_pylist()
            tokenized = _TokenizedTexts.of(texts)
            seed_starts, seeds = tokenized.seeds(min_match)
            passes_filter = broadcast_filter.value.may_hold(seeds)
            if not passes_filter.any():
                continue
            seed_starts = seed_starts[passes_filter]
            seeds = seeds[passes_filter]
            seed_rows = np.searchsorted(tokenized.first_words, seed_starts, "right") - 1
            breaks = np.flatnonzero(
                (np.diff(seed_starts) > min_match) | (np.diff(seed_rows) > 0)
            )
            first_seeds, last_seeds = np.append(0, breaks + 1), np.append(
                breaks, len(seed_starts) - 1
            )
            text_offsets = tokenized.text_starts[seed_rows[first_seeds]]
            starts = tokenized.starts[seed_starts[first_seeds]] - text_offsets
            ends = (
                tokenized.ends[seed_starts[last_seeds] + min_match - 1] - text_offsets
            )
            excerpts = [
                texts[i][start:end]
                for i, start, end in zip(seed_rows[first_seeds], starts, ends)
            ]
            matched_rows, seed_counts = np.unique(seed_rows, return_counts=True)
            excerpt_offsets = np.searchsorted(
                first_seeds, lengths_to_offsets(seed_counts)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(matched_rows),
                    "text_hash": chunk["text_hash"].take(matched_rows),
                    "excerpts": _to_list_array(pa.array(excerpts), excerpt_offsets),
                    "starts": _to_list_array(starts, excerpt_offsets),
                    "seeds": _to_list_array(seeds, lengths_to_offsets(seed_counts)),
                }
            )

    texts = docs.select(_row_key().alias("key"), expr("string(text)")).select(
        "key.*", "text"
    )
    schema = """doc_id LONG, text_hash LONG, excerpts ARRAY<STRING>, starts ARRAY<LONG>,
        seeds ARRAY<LONG>"""
    return map_batches(texts, extract_batches, schema).withColumn(
        "seeds", array_distinct("seeds")
    )


def _find_candidate_pairs(
    candidate_docs: DataFrame, items: DataFrame, min_match: int
) -> DataFrame:
    """Return the (`suspect`, `item`) pairs whose shared seeds could reach the required coverage.

    Joining on template seeds would pair every item using the template with every document
    containing the phrase. Unless these seeds alone can reach an item's required coverage, they are
    assumed to match and excluded from the join.
    """
    seeds = items.select("item", "needed", posexplode("seeds").alias("place", "seed"))
    seed_frequencies = seeds.groupBy("seed").agg(count_distinct("item").alias("items"))
    seeds = seeds.join(
        seed_frequencies.filter(col("items") > _COMMON_SEED_THRESHOLD), "seed", "left"
    )
    seed_span_sql = f"place -> sequence(place, place + {min_match - 1})"
    covered_words_sql = (
        f"size(array_distinct(flatten(transform({{}}, {seed_span_sql}))))"
    )
    by_item = seeds.groupBy("item", "needed").agg(
        expr("collect_list(place) FILTER (WHERE items IS NOT NULL) AS granted"),
        expr("collect_list(struct(place, seed, items IS NOT NULL AS common)) AS seeds"),
    )
    item_seeds = (
        by_item.selectExpr(
            "item",
            "needed",
            "seeds",
            f"{covered_words_sql.format('granted')} AS granted",
        )
        .selectExpr("item", "needed", "granted", "inline(seeds)")
        .filter("NOT common OR granted >= needed")
        .selectExpr(
            "item",
            "place",
            "seed",
            "needed - if(granted < needed, granted, 0) AS missing",
        )
    )
    doc_seeds = candidate_docs.select("suspect", explode("seeds").alias("seed"))
    return (
        salted_join(doc_seeds, item_seeds, ["seed"])
        .groupBy("suspect", "item", "missing")
        .agg(collect_list("place").alias("places"))
        .filter(f"{covered_words_sql.format('places')} >= missing")
        .select("suspect", "item")
    )


def _batch_candidate_items(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Group the candidate `items` of each `suspect` into rows of at most `_ITEMS_PER_BLOCK`."""
    pairs = salted_join(candidates, items.drop("seeds"), ["item"])
    row_number = F.row_number().over(Window.partitionBy("suspect").orderBy("item"))
    return (
        pairs.withColumn("block", ceil(row_number / _ITEMS_PER_BLOCK))
        .groupBy("suspect", "block")
        .agg(collect_list(struct("item_id", "text", "needed")).alias("items"))
        .drop("block")
    )


def _verify_candidate_pairs(blocks: DataFrame, min_match: int) -> DataFrame:
    """Tile each pair and keep those with enough coverage. Offsets are relative to the excerpt."""
    tile_fields = ("item_word", "words", "excerpt", "start", "end")
    column_types = {
        "suspect": pa.binary(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(pa.struct([(name, pa.int32()) for name in tile_fields])),
    }

    def find_overlaps(block: dict) -> Iterator[dict]:
        excerpt_index = _ExcerptIndex(block["excerpts"], min_match)
        for item in block["items"]:
            tokenized = _TokenizedTexts.of([item["text"]])
            tiles = excerpt_index.tiles(tokenized)
            if (covered_words := sum(tile[1] for tile in tiles)) >= item["needed"]:
                coverage = covered_words / len(tokenized.starts)
                yield dict(
                    zip(
                        column_types,
                        (block["suspect"], item["item_id"], coverage, tiles),
                    )
                )

    def verify_batches(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            overlaps = [
                overlap
                for block in batch.to_pylist()
                for overlap in find_overlaps(block)
            ]
            yield pa.RecordBatch.from_pylist(overlaps, pa.schema(column_types))

    tile_fields_ddl = ", ".join(f"{name}: INT" for name in tile_fields)
    schema = f"suspect BINARY, item_id LONG, coverage DOUBLE, tiles ARRAY<STRUCT<{tile_fields_ddl}>>"
    return map_batches(blocks, verify_batches, schema)


class _ExcerptIndex:
    """A sorted seed index over a document's excerpts, used to tile items only where they can match.

    Without it, a document containing an entire benchmark would need a full scan for every item.
    """

    def __init__(self, excerpts: list[str], min_match: int) -> None:
        self._min_match = min_match
        self._words = _TokenizedTexts.of(excerpts)
        self._spelled = self._words.spelled()
        self._excerpt_of = offsets_to_parent_indices(self._words.first_words)
        seed_starts, seeds = self._words.seeds(min_match)
        order = np.argsort(seeds)
        self._firsts = seed_starts[order]
        self._seeds = seeds[order]

    def tiles(self, item: _TokenizedTexts) -> list[tuple]:
        """Return each tile's item word index, length, excerpt index and span in that excerpt."""
        tokenized = self._words
        word_indices = self._under_seeds_of(item)
        doc_words = [
            self._spelled[index] if index >= 0 else None for index in word_indices
        ]
        tiles = []
        for item_word, doc_word, length in find_greedy_tiles(
            item.spelled(), doc_words, self._min_match
        ):
            first_word = word_indices[doc_word]
            excerpt_idx = self._excerpt_of[first_word]
            offset = tokenized.text_starts[excerpt_idx]
            start = tokenized.starts[first_word] - offset
            end = tokenized.ends[first_word + length - 1] - offset
            tiles.append((item_word, length, excerpt_idx, start, end))
        return tiles

    def _under_seeds_of(self, item: _TokenizedTexts) -> list[int]:
        """Return the sorted indices of the words covered by the item's seeds.

        A -1 sentinel marks each gap or excerpt boundary that a tile must not cross.
        """
        item_seeds = np.unique(item.seeds(self._min_match)[1])
        low, high = (
            np.searchsorted(self._seeds, item_seeds, side) for side in ("left", "right")
        )
        seed_starts = self._firsts[concat_ranges(low, high - low)]
        word_indices = np.unique(seed_starts[:, None] + np.arange(self._min_match))
        is_boundary = (np.diff(word_indices) > 1) | (
            np.diff(self._excerpt_of[word_indices]) > 0
        )
        return np.insert(word_indices, np.flatnonzero(is_boundary) + 1, -1).tolist()
