"""Score documents with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Exact counts for all training words are kept in a vocabulary table of unbounded size. Exchange
clustering assigns classes to terms rather than words: each frequent word has a dedicated term,
while rare words, whose few contexts would cause overfitting, share terms by suffix hash. Every word
therefore has a class, even if it is out of vocabulary. Only the most frequent words are broadcast;
terms and counts for the rest are looked up with joins.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
)

from tillstream.llm.batches import (
    BatchIterator,
    compress_array,
    decompress_array,
    map_batches,
    lengths_to_offsets,
    pack_binary_array,
    slice_by_size,
    chunk_text_batches,
    unpack_binary_array,
)
from tillstream.llm.word_classes import WordClasses, count_neighbours, fit_word_classes
from tillstream.llm.words import END_TOKEN, HASH_MULTIPLIER, tokenize_words
from tillstream.operators.ordered import with_row_number
from tillstream.operators.skew import salted_join
from tillstream.scratch import materialize, materialize_with_metrics

_SUFFIX_BYTES = 3
_SUFFIX_HASH_BITS = 11
_MAX_FREQUENT_WORD_LENGTH = 64
_CHUNK_BYTES = 1 << 22
_TOKENS_PER_CHUNK = 1 << 20

# Collect the index and term ID of each out-of-lexicon word in a row that has a dedicated term.
_OWN_TERMS_AGG_EXPR = (
    "collect_list(struct(place, term)) FILTER (WHERE term IS NOT NULL) AS own"
)


@dataclass(frozen=True)
class Lexicon:
    """`END_TOKEN` and the most frequent words in descending order, with their training counts.

    The first `held_terms` entries have dedicated terms, out of `own_terms` dedicated terms in the
    full vocabulary. Suffix term IDs start at `own_terms`.
    """

    words: pa.Array
    counts: np.ndarray
    held_terms: int
    own_terms: int

    @property
    def terms(self) -> int:
        """The total number of dedicated and suffix terms."""
        return self.own_terms + (1 << _SUFFIX_HASH_BITS)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's lexicon index (or -1) and term ID, falling back to its suffix term."""
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        fallback_positions = np.flatnonzero(
            (indices < 0) | (indices >= self.held_terms)
        )
        data, offsets = unpack_binary_array(words)
        starts = offsets[fallback_positions]
        ends = offsets[fallback_positions + 1]
        suffix_hashes = np.zeros(len(fallback_positions), np.uint64)
        for i in range(1, _SUFFIX_BYTES + 1):
            suffix_hashes = (
                suffix_hashes + data[np.maximum(ends - i, starts)]
            ) * HASH_MULTIPLIER
        term_ids = indices.copy()
        term_ids[fallback_positions] = self.own_terms + (
            suffix_hashes >> (64 - _SUFFIX_HASH_BITS)
        )
        return indices, term_ids


@dataclass(frozen=True)
class ClassBigramModel:
    """A class-based bigram model fitted by `fit_class_model`.

    Attributes:
        vocabulary: Every training `word` with its `count`.
        own_words: Every `word` that has a dedicated term, with its `term` ID.
        lexicon: The broadcast `Lexicon`, used to look up frequent words without a shuffle.
        classes: The result of exchange clustering.
        class_words: The number of distinct training words in each class.
    """

    vocabulary: DataFrame
    own_words: DataFrame
    lexicon: Broadcast
    classes: WordClasses
    class_words: np.ndarray

    def emission_totals(self) -> np.ndarray:
        """Return each class's denominator in P(word | class) = (count + 1) / total.

        Add-one smoothing covers the known words plus one unknown word per suffix term.
        """
        suffix_classes = self.classes.of_term[self.lexicon.value.own_terms :]
        unknown_word_counts = np.bincount(
            suffix_classes, minlength=len(self.class_words)
        )
        return self.classes.bigrams.sum(axis=1) + self.class_words + unknown_word_counts

    def transitions(self) -> np.ndarray:
        """Return P(class | previous class), with Witten-Bell smoothing toward class frequencies."""
        bigrams = self.classes.bigrams
        totals = self.emission_totals()
        distinct_successors = np.maximum(
            np.count_nonzero(bigrams, axis=1, keepdims=True), 1
        )
        smoothed = bigrams + distinct_successors * totals / totals.sum()
        return smoothed / smoothed.sum(axis=1, keepdims=True)


def fit_class_model(
    docs: DataFrame,
    *,
    classes: int = 64,
    passes: int = 8,
    min_count: int = 10,
    max_own_terms: int | None = None,
    lexicon_size: int = 1 << 18,
) -> ClassBigramModel:
    """Count the words and bigrams in the `text` column and cluster the words into classes.

    Args:
        classes: Number of classes, including the end token's class.
        passes: Maximum number of exchange clustering passes.
        min_count: Minimum number of occurrences for a word to get a dedicated term.
        max_own_terms: Optional cap on the number of words with dedicated terms, for a
            deliberately coarser model.
        lexicon_size: Number of words of up to 64 bytes to broadcast with their counts. Other words
            are looked up with a join, so this does not affect results.

    A null or empty text counts as a single end token, and rows are not deduplicated. Ties in word
    count are broken lexicographically. With no documents, all words are unknown and equally likely.
    """
    texts = docs.selectExpr("string(text)")
    partial_counts = map_batches(texts, _count_words, "word STRING, count BIGINT")
    vocabulary, corpus_metrics = materialize_with_metrics(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        expr("coalesce(sum(count), 0) AS tokens"),
    )
    word_terms, num_word_terms = _assign_term_ids(vocabulary, min_count, max_own_terms)
    words, counts = _get_most_frequent_words(vocabulary, lexicon_size)
    num_lexicon_terms = min(
        1 + int(np.count_nonzero(counts[1:] >= min_count)), num_word_terms
    )
    sc = docs.sparkSession.sparkContext
    lexicon = sc.broadcast(Lexicon(words, counts, num_lexicon_terms, num_word_terms))
    bigram_counts = _count_bigrams(texts, word_terms, lexicon, corpus_metrics["tokens"])
    clustering = fit_word_classes(bigram_counts, lexicon.value.terms, classes, passes)
    words_per_class = np.zeros(classes)
    classified_words = _assign_word_classes(
        vocabulary, word_terms, lexicon, clustering.of_term
    )
    class_sizes = classified_words.groupBy("word_class").count()
    for word_class, size in class_sizes.collect():
        words_per_class[word_class] = size
    words_per_class[clustering.of_term[0]] = 1
    return ClassBigramModel(
        vocabulary, word_terms, lexicon, clustering, words_per_class
    )


def get_word_classes(model: ClassBigramModel) -> DataFrame:
    """Return every training `word` with its `count` and `word_class`."""
    return _assign_word_classes(
        model.vocabulary, model.own_words, model.lexicon, model.classes.of_term
    )


def score_documents(docs: DataFrame, model: ClassBigramModel) -> DataFrame:
    """Score each row's full `text`, tokenized as its words followed by one end token.

    Returns one row per input row: `doc_id`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (log10 probability under an add-one unigram baseline),
    `score` (log10 probability under the class model) and per-token `perplexity`.

    A null or empty text counts as a single end token, and long texts are not truncated. Duplicate
    rows and rows with a null ID are scored normally. Other columns are ignored, and empty input
    produces empty output.
    """
    partial_scores = _score_frequent_words(docs, model).withColumn(
        "row", monotonically_increasing_id()
    )
    # Materialize so that the nondeterministic row IDs stay stable.
    partial_scores = materialize(partial_scores)
    # Out-of-lexicon words can still skew the join: they may be long, or rare only in training.
    occurrences = partial_scores.select(
        "row", posexplode("rare_words").alias("place", "word")
    )
    rare_word_stats = (
        salted_join(
            occurrences,
            model.vocabulary.join(model.own_words, "word", "left"),
            ["word"],
        )
        .groupBy("row")
        .agg(
            expr("count(*) AS rare_known"),
            expr("sum(log10(count + 1)) AS rare_counts"),
            expr(_OWN_TERMS_AGG_EXPR),
        )
    )
    doc_stats = partial_scores.join(rare_word_stats, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + zeroifnull(rare_known) AS n_known",
        "log_counts + zeroifnull(rare_counts) AS log_counts",
        "classes",
        "rare_positions",
        "own",
    )
    train_tokens = int(model.classes.bigrams.sum())
    vocab_size = int(model.class_words.sum()) if train_tokens else 0
    log_counts = col("log_counts")
    base_log_normalizer = col("n_tokens") * float(
        np.log10(train_tokens + vocab_size + 1)
    )
    score = log_counts + col("log_classes")
    return _add_class_log_probs(doc_stats, model).select(
        "doc_id",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (log_counts - base_log_normalizer).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def _count_words(batches: BatchIterator) -> BatchIterator:
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        word_counts = pc.value_counts(tokenize_words(chunk["text"])[0])
        yield pa.record_batch(word_counts.flatten(), ["word", "count"])


def _get_most_frequent_words(
    vocabulary: DataFrame, max_words: int
) -> tuple[pa.Array, np.ndarray]:
    short_words = vocabulary.filter(octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    # Prefilter by a count threshold so that each task need not send `max_words` candidates.
    histogram = short_words.groupBy(
        expr("bigint(pow(1.25, floor(log(1.25, count)))) AS least")
    ).count()
    threshold = running_total = 0
    for threshold, bucket_size in sorted(histogram.collect(), reverse=True):
        if (running_total := running_total + bucket_size) > max_words:
            break
    is_word = col("word") != END_TOKEN
    candidates = short_words.filter((col("count") >= threshold - 1) | ~is_word)
    top_words = (
        candidates.orderBy(is_word, desc("count"), "word")
        .limit(max_words + 1)
        .toArrow()
    )
    if not len(top_words):
        return pa.array([END_TOKEN]), np.zeros(1, np.int64)
    return (
        top_words["word"].combine_chunks().cast(pa.string()),
        top_words["count"].to_numpy(),
    )


def _assign_term_ids(
    vocabulary: DataFrame, min_count: int, max_terms: int | None
) -> tuple[DataFrame, int]:
    """Return the (`word`, `term`) table of dedicated terms, and their count including `END_TOKEN`.

    The sort order matches `_get_most_frequent_words`, so a word's lexicon index is its term ID.
    """
    frequent_words = vocabulary.filter(
        (col("count") >= min_count) & (col("word") != END_TOKEN)
    )
    sort_keys = [
        f"int(octet_length(word) > {_MAX_FREQUENT_WORD_LENGTH})",
        "-count",
        "word",
    ]
    ranked_words = with_row_number(materialize(frequent_words), [], sort_keys, "term")
    if max_terms is not None:
        ranked_words = ranked_words.filter(col("term") <= max_terms)
    word_terms, metrics = materialize_with_metrics(
        ranked_words.selectExpr("word", "int(term)"), expr("count(*) AS words")
    )
    return word_terms, 1 + metrics["words"]


def _count_bigrams(
    texts: DataFrame, word_terms: DataFrame, lexicon: Broadcast, num_tokens: int
) -> DataFrame:
    """Encode texts in chunks, resolve out-of-lexicon terms with a join, and run `count_neighbours`.

    Until the join, an out-of-lexicon word has a placeholder code: its index in the chunk's
    `rare_words` list, offset by the total number of terms.
    """
    placeholder_offset = lexicon.value.terms

    def encode_chunks(batches: BatchIterator) -> BatchIterator:
        for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
            words, _ = tokenize_words(chunk["text"])
            indices, codes = lexicon.value.look_up(words)
            rare_words = words.filter(indices < 0).dictionary_encode()
            suffix_terms = np.zeros(len(rare_words.dictionary), np.int32)
            suffix_terms[rare_words.indices.to_numpy()] = codes[indices < 0]
            codes[indices < 0] = placeholder_offset + rare_words.indices.to_numpy()
            yield pa.record_batch(
                {
                    "codes": [compress_array(codes, "<i4")],
                    "endings": [compress_array(suffix_terms, "<i4")],
                    "rare_words": pa.ListArray.from_arrays(
                        [0, len(suffix_terms)], rare_words.dictionary
                    ),
                }
            )

    def decode_term_ids(batches: BatchIterator) -> Iterator[np.ndarray]:
        for batch in batches:
            for codes, suffix_terms, matches in zip(*batch.columns):
                term_ids, rare_terms = (
                    decompress_array(data.as_py(), "<i4")
                    for data in (codes, suffix_terms)
                )
                if matches.is_valid:
                    rare_indices, matched_terms = (
                        field.to_numpy() for field in matches.values.flatten()
                    )
                    rare_terms[rare_indices] = matched_terms
                is_rare = term_ids >= placeholder_offset
                term_ids[is_rare] = rare_terms[term_ids[is_rare] - placeholder_offset]
                yield term_ids

    chunks = map_batches(
        texts, encode_chunks, "codes BINARY, endings BINARY, rare_words ARRAY<STRING>"
    )
    chunks = materialize(chunks.withColumn("row", monotonically_increasing_id()))
    # Words are deduplicated within each chunk, so this join has no hot keys.
    term_matches = (
        chunks.select("row", posexplode("rare_words").alias("place", "word"))
        .join(word_terms.filter(col("term") >= lexicon.value.held_terms), "word")
        .groupBy("row")
        .agg(expr(_OWN_TERMS_AGG_EXPR))
    )
    resolved_chunks = chunks.join(term_matches, "row", "left").select(
        "codes", "endings", "own"
    )
    return count_neighbours(resolved_chunks, decode_term_ids, num_tokens)


def _assign_word_classes(
    vocabulary: DataFrame,
    word_terms: DataFrame,
    lexicon: Broadcast,
    term_to_class: np.ndarray,
) -> DataFrame:
    class_lookup = vocabulary.sparkSession.sparkContext.broadcast(term_to_class)
    suffix_lexicon = Lexicon(
        pa.array([END_TOKEN]), np.zeros(1, np.int64), 1, lexicon.value.own_terms
    )

    def classify(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            _, suffix_terms = suffix_lexicon.look_up(batch["word"].cast(pa.string()))
            term_ids = pc.coalesce(batch["term"], pa.array(suffix_terms)).to_numpy()
            class_ids = pa.array(class_lookup.value[term_ids], pa.int32())
            yield batch.drop_columns("term").append_column("word_class", class_ids)

    words = vocabulary.join(word_terms, "word", "left")
    return map_batches(words, classify, "word STRING, count BIGINT, word_class INT")


def _score_frequent_words(docs: DataFrame, model: ClassBigramModel) -> DataFrame:
    """Compute partial scores without a shuffle, listing the `rare_words` that still need a lookup.

    In the per-token `classes` column, rare words are provisionally assigned their suffix's class.
    """
    lexicon = model.lexicon
    class_lookup = docs.sparkSession.sparkContext.broadcast(model.classes.of_term)

    def compute_partial_scores(batches: BatchIterator) -> BatchIterator:
        counts = np.append(lexicon.value.counts, 0)
        log_counts = np.log10(counts + 1)
        for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
            words, offsets = tokenize_words(chunk["text"])
            indices, term_ids = lexicon.value.look_up(words)
            starts = offsets[:-1]
            rare_offsets = lengths_to_offsets(indices < 0)[offsets].astype(np.int32)
            rare_positions = np.flatnonzero(indices < 0) - np.repeat(
                starts, np.diff(rare_offsets)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "n_known": np.add.reduceat(counts[indices] > 0, starts),
                    "log_counts": np.add.reduceat(log_counts[indices], starts),
                    "classes": pack_binary_array(class_lookup.value[term_ids], offsets),
                    "rare_positions": pack_binary_array(
                        rare_positions.astype("<i4"), rare_offsets
                    ),
                    "rare_words": pa.ListArray.from_arrays(
                        rare_offsets, words.filter(indices < 0)
                    ),
                }
            )

    schema = """doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE,
        classes BINARY, rare_positions BINARY, rare_words ARRAY<STRING>"""
    return map_batches(
        docs.selectExpr("bigint(doc_id)", "string(text)"),
        compute_partial_scores,
        schema,
    )


def _add_class_log_probs(doc_stats: DataFrame, model: ClassBigramModel) -> DataFrame:
    """Resolve classes for the rare words in `own`, then sum each document's class log weights."""
    class_lookup = doc_stats.sparkSession.sparkContext.broadcast(model.classes.of_term)
    # Only a class with no terms has zero probability, and no word maps to such a class.
    transition_weights = model.transitions() / np.maximum(model.emission_totals(), 1)
    log_weights = np.log10(np.where(transition_weights > 0, transition_weights, 1))

    def sum_log_weights(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["n_tokens"].to_numpy(), _TOKENS_PER_CHUNK
            ):
                chunk = batch[row_slice]
                class_ids, offsets = unpack_binary_array(
                    chunk["classes"], class_lookup.value.dtype.str
                )
                positions, rare_offsets = unpack_binary_array(
                    chunk["rare_positions"], "<i4"
                )
                match_counts = (
                    pc.list_value_length(chunk["own"]).fill_null(0).to_numpy()
                )
                doc_indices = np.repeat(np.arange(len(chunk)), match_counts)
                rare_indices, term_ids = (
                    field.to_numpy() for field in chunk["own"].flatten().flatten()
                )
                class_ids = class_ids.copy()
                class_ids[
                    offsets[doc_indices]
                    + positions[rare_offsets[doc_indices] + rare_indices]
                ] = class_lookup.value[term_ids]
                log_sums = np.add.reduceat(
                    log_weights[np.roll(class_ids, 1), class_ids], offsets[:-1]
                )
                output_batch = chunk.drop_columns(["classes", "rare_positions", "own"])
                yield output_batch.append_column("log_classes", pa.array(log_sums))

    schema = "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE, log_classes DOUBLE"
    return map_batches(doc_stats, sum_log_weights, schema)
