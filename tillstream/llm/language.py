"""Language identification using error-correcting output codes.

Each language has a codeword, and each bit has a binary logistic classifier over character n-grams.
A text is assigned the language whose codeword minimizes the loss, with each bit weighted by its
accuracy on that language (loss-weighted decoding; Escalera, Pujol and Radeva, 2008). Redundant bits
correct individual classifier errors, and near ties are reported as ambiguous.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    regexp_replace,
    xxhash64,
)

from tillstream.llm.batches import ship_package_to_executors, slice_by_text_bytes
from tillstream.llm.words import all_characters, to_code_points, lower_case_table

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_CHUNK = 1 << 16

# Training passages cycle through these word counts so that the model also handles short texts.
_PASSAGE_WORD_COUNTS = (1, 2, 3, 6, 12)
# Split unspaced scripts into words of up to 20 characters, which caps a passage at 252 characters.
_PASSAGE_WORD_PATTERN = r"\S{1,20}\s?"
# Texts with more characters than this are scored like an average span of this length.
_EVIDENCE_LENGTH_CAP = 80

_EPOCHS = 2
_TRAINING_BATCH_SIZE = 256
_LEARNING_RATE = 0.7


@dataclass(frozen=True)
class LanguageCodeModel:
    """Language identification model trained by `fit_language_model`.

    Attributes:
        languages: Sorted language labels.
        codewords: Code matrix of +1 and -1, indexed by language and bit.
        weights: Classifier weights, indexed by bit and hashed n-gram.
        reliability: Accuracy of each bit on each language, normalized to sum to 1 per language.
    """

    languages: Sequence[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each text, the log-odds that each bit is +1 and whether it has any letters."""
        letters, offsets = _extract_letters(texts)
        weight_sums = np.zeros((len(self.weights), len(texts)))
        for start in range(0, len(letters), _CHARS_PER_CHUNK):
            end = min(start + _CHARS_PER_CHUNK, len(letters))
            first_text, last_text = (
                np.searchsorted(offsets, [start, end - 1], "right") - 1
            )
            chunk_offsets = np.maximum(offsets[first_text : last_text + 1] - start, 0)
            features = _hash_ngrams(letters, start, end)
            for bit_weights, bit_sums in zip(self.weights, weight_sums):
                bit_sums[first_text : last_text + 1] += np.add.reduceat(
                    bit_weights.take(features).sum(axis=0),
                    chunk_offsets,
                    dtype=np.float64,
                )
        lengths = np.diff(offsets)
        return (weight_sums * _length_scale_factor(lengths)).T, lengths > 1

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to language probabilities for each text using loss-weighted decoding."""
        losses = np.logaddexp(0, -margins) @ (self.reliability * (self.codewords > 0)).T
        losses += np.logaddexp(0, margins) @ (self.reliability * (self.codewords < 0)).T
        # Codewords differ in about half their bits, so doubling gives those bits' mean log-odds.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame, *, sample_documents: int = 4000, max_passages: int = 120_000
) -> LanguageCodeModel:
    """Train on a bounded sample of (`text`, `lang`) rows, skipping rows where either is null.

    Args:
        sample_documents: Approximate number of rows to sample, split evenly across languages. Rows
            are sampled by a hash of the text and deduplicated.
        max_passages: Maximum number of training passages, each at most 252 characters long.

    If there is no labelled text, the returned model has no languages.
    """
    passages = _sample_passages(docs, sample_documents, max_passages)
    languages, labels = np.unique(
        np.array(passages["lang"].to_pylist()), return_inverse=True
    )
    codewords = generate_codewords(len(languages))
    weights, is_correct = _train_bit_classifiers(
        passages["passage"].to_pylist(), codewords[labels]
    )
    correct_counts = np.ones(codewords.shape)
    np.add.at(correct_counts, labels, is_correct)
    reliability = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageCodeModel(languages.tolist(), codewords, weights, reliability)


def identify_languages(
    docs: DataFrame, model: LanguageCodeModel, min_lead: float = 0.5
) -> DataFrame:
    """Add `lang_pred`, its `score` (0 to 1) and `ambiguous`, predicted from each row's full `text`.

    A text is ambiguous if the top two scores differ by less than `min_lead`. Ties go to the first
    label. Null texts and texts without letters get `und` with score 0, as do all texts if the model
    has no languages. Rows are scored independently, so duplicates are preserved and an empty input
    gives an empty result. Existing columns with any of the three names are overwritten.
    """
    prediction = _language_prediction_column(docs.sparkSession, model, min_lead)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "ambiguous")}
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageCodeModel, min_lead: float = 0.5
) -> DataFrame:
    """Drop rows whose text has no letters or an ambiguous language, preserving all columns."""
    return docs.filter(
        _language_prediction_column(docs.sparkSession, model, min_lead)["accepted"]
    )


def generate_codewords(num_languages: int) -> np.ndarray:
    """Generate +1/-1 codewords with large pairwise Hamming distances, one row per language.

    Up to five languages use the exhaustive code of all binary splits. Larger sets use the best of
    200 random codes, whose length is logarithmic in the number of languages.
    """
    if num_languages <= 5:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1, -1], num_languages), (5 * (num_languages - 1).bit_length(), 1)
    ).T
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _language_prediction_column(
    spark: SparkSession, model: LanguageCodeModel, min_lead: float
) -> Column:
    ship_package_to_executors(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("lang_pred STRING, score DOUBLE, ambiguous BOOLEAN, accepted BOOLEAN")
    def predict_language_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_text_bytes(texts, 1 << 20):
                yield _predict_languages(
                    texts[row_slice].fill_null("").to_pylist(),
                    broadcast_model.value,
                    min_lead,
                )

    return predict_language_udf(col("text").cast("string"))


def _predict_languages(
    texts: list[str], model: LanguageCodeModel, min_lead: float
) -> pa.StructArray:
    margins, has_letters = model.margins(texts)
    # Pad with two "undetermined" columns so that the top two scores always exist.
    probabilities = np.zeros((len(texts), 2 + len(model.languages)))
    if model.languages:
        probabilities[:, 2:] = model.decode(margins) * has_letters[:, None]
    second_score, top_score = np.sort(probabilities, axis=1)[:, -2:].T
    labels = pa.array([UNDETERMINED, UNDETERMINED, *model.languages]).take(
        probabilities.argmax(axis=1)
    )
    is_ambiguous = (top_score > 0) & (top_score - second_score < min_lead)
    return pa.StructArray.from_arrays(
        [
            labels,
            pa.array(top_score),
            pa.array(is_ambiguous),
            pa.array(has_letters & ~is_ambiguous),
        ],
        ["lang_pred", "score", "ambiguous", "accepted"],
    )


def _sample_passages(
    docs: DataFrame, sample_documents: int, max_passages: int
) -> pa.Table:
    """Sample (`lang`, `passage`) rows in a deterministic pseudorandom order based on content hashes."""
    labelled = docs.selectExpr("string(lang)", "string(text)").filter(
        "lang IS NOT NULL"
    )
    lang_counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang holds more than {MAX_LANGUAGES} labels")
    num_languages = max(len(lang_counts), 1)
    sample_rates = map_from_arrays(
        lit([lang for lang, _ in lang_counts]).cast("array<string>"),
        lit(
            [sample_documents / num_languages / count for _, count in lang_counts]
        ).cast("array<double>"),
    )
    uniform_hash = pmod(xxhash64("text"), 1 << 40) / (1 << 40)
    sampled_docs = labelled.filter(uniform_hash < sample_rates[col("lang")]).distinct()
    words_per_segment = sum(_PASSAGE_WORD_COUNTS)
    passage_spans = zip(
        np.cumsum([1, *_PASSAGE_WORD_COUNTS]).tolist(), _PASSAGE_WORD_COUNTS
    )
    normalized_text = regexp_replace("text", r"\s\s+", " ")
    segments = regexp_extract_all(
        normalized_text, lit(f"(?:{_PASSAGE_WORD_PATTERN}){{1,{words_per_segment}}}"), 0
    )
    words = regexp_extract_all("run", lit(_PASSAGE_WORD_PATTERN), 0)
    passage_cols = [
        array_join(F.slice("words", start, length), "")
        for start, length in passage_spans
    ]
    passages = (
        sampled_docs.select("lang", explode(segments).alias("run"))
        .select("lang", xxhash64("run").alias("origin"), words.alias("words"))
        .select("lang", "origin", explode(array(*passage_cols)).alias("passage"))
        .filter(col("passage").rlike(r"\p{L}"))
        .select("lang", "passage", xxhash64("origin", "passage").alias("lot"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy("lot", "passage")
    )
    sampled_passages = passages.withColumn("place", row_number).filter(
        col("place") <= max_passages // num_languages
    )
    return sampled_passages.toArrow().sort_by(
        [("lot", "ascending"), ("lang", "ascending")]
    )


def _train_bit_classifiers(
    passages: list[str], targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Train one logistic regression per bit with Adagrad.

    Returns the weights and a mask of the bits predicted correctly for each passage before training
    on it (progressive validation).
    """
    weights = np.zeros((targets.shape[1], 1 << _FEATURE_BITS), np.float32)
    squared_gradients = np.full(weights.shape, 1e-2, np.float32)
    is_correct = np.zeros(targets.shape, bool)
    batch_size = int(np.clip(len(passages) // 64, 1, _TRAINING_BATCH_SIZE))
    for epoch in range(_EPOCHS):
        for start in range(0, len(passages), batch_size):
            rows = slice(start, start + batch_size)
            letters, offsets = _extract_letters(passages[rows])
            features = _hash_ngrams(letters, 0, len(letters))
            active_features, inverse_indices = np.unique(
                features.ravel(), return_inverse=True
            )
            lengths = np.diff(offsets)
            scale = _length_scale_factor(lengths)
            for bit, signs in enumerate(targets[rows].T):
                weight_sums = np.add.reduceat(
                    weights[bit].take(features).sum(axis=0), offsets[:-1]
                )
                signed_margins = signs * weight_sums * scale
                if epoch == 0:
                    is_correct[rows, bit] = signed_margins > 0
                residuals = np.repeat(
                    signs * scale * np.exp(-np.logaddexp(0, signed_margins)), lengths
                )
                gradient = np.bincount(
                    inverse_indices, np.tile(residuals, _MAX_NGRAM_LENGTH)
                ) * (active_features > 0)
                squared_gradients[bit, active_features] += gradient**2
                step_size = _LEARNING_RATE / np.sqrt(
                    squared_gradients[bit, active_features]
                )
                weights[bit, active_features] += step_size * gradient
    return weights, is_correct


@cache
def _build_letter_table() -> np.ndarray:
    return lower_case_table() * np.char.isalpha(all_characters())


def _extract_letters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letters and text offsets, with a 0 before each text and after each word."""
    code_points, offsets = to_code_points([f" {text} " for text in texts])
    letters = _build_letter_table().take(code_points)
    keep = letters > 0
    keep[1:] |= letters[:-1] > 0
    keep[offsets[:-1]] = True
    keep = np.flatnonzero(keep)
    return letters.take(keep), np.searchsorted(keep, offsets)


def _hash_ngrams(letters: np.ndarray, start: int, end: int) -> np.ndarray:
    """Return n-gram hashes by length and start position, with 0 for those crossing word boundaries."""
    size = end - start
    window = np.zeros(size + _MAX_NGRAM_LENGTH, np.uint32)
    chunk = letters[start : end + _MAX_NGRAM_LENGTH]
    window[: len(chunk)] = chunk
    is_letter = window > 0
    features = np.empty((_MAX_NGRAM_LENGTH, size), np.intp)
    hashes = np.ones(size, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes ^ hashes >> 15) * _HASH_MULTIPLIER + window[
            offset : offset + size
        ]
        if offset < 2:
            in_word = is_letter[:size] | is_letter[offset : offset + size]
        else:
            in_word = in_word & is_letter[offset - 1 : offset - 1 + size]
        features[offset] = (hashes * _HASH_MULTIPLIER >> (32 - _FEATURE_BITS)) * in_word
    return features


def _length_scale_factor(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(np.minimum(lengths, _EVIDENCE_LENGTH_CAP)) / lengths
