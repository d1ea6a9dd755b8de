"""Extract a page's main text as its maximum-scoring subsequence (Pasternack and Roth, 2009).

Labelled pages are used to estimate the probability that each token type is in the main text. Words
score that probability, and tags are penalized in proportion to the probability that they are
outside it. A single linear scan finds the highest-scoring span.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, pmod, xxhash64

from tillstream.llm.batches import (
    BatchIterator,
    map_batches,
    ship_package_to_executors,
    slice_by_text_bytes,
)
from tillstream.llm.markup import (
    EMPHASIS_TAGS,
    PROSE_BLOCK_TAGS,
    Token,
    render,
    tokenize,
)

# A tag that is never in the main text cancels the score of this many words that always are.
_WORDS_PER_TAG = 3.25
# Pseudo-count for smoothing: the prior has the weight of this many labelled tokens.
_PRIOR_TOKENS = 20
# Score floor, since a page without semantic markup may put its text where no labelled page did.
_MIN_UNMARKED_WORD_SCORE = 0.25
_EPSILON = 1e-6


@dataclass(frozen=True)
class TokenWeights:
    """Token counts as (main text count, total count), keyed by (setting, name)."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def of(self, setting: str, name: str) -> float:
        """Return the score for this token type: positive per word, negative per tag."""
        main_count, total_count = self.counts.get((setting, name), (0, 0))
        probability = (
            main_count + _PRIOR_TOKENS * _prior_probability(setting, name)
        ) / (total_count + _PRIOR_TOKENS)
        if not name.startswith("#"):
            return _WORDS_PER_TAG * (probability - 1)
        return (
            max(probability, _MIN_UNMARKED_WORD_SCORE)
            if setting in ("core", "margin")
            else probability
        )


def label_by_markup(pages: DataFrame, *, sample_pages: int = 3000) -> DataFrame:
    """Generate labelled (`html`, `text`) rows from pages whose markup identifies the article.

    Samples approximately `sample_pages` pages by a hash of their HTML and deduplicates them.
    """

    def label_batches(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            tokenized_pages = (tokenize(html.as_py()) for html in batch["html"])
            article_tokens = (
                [token for token in page if token.setting == "article"]
                for page in tokenized_pages
            )
            yield batch.append_column(
                "text", pa.array(map(render, article_tokens), pa.string())
            )

    sample_rate = sample_pages / max(pages.count(), 1)
    uniform_hash = pmod(xxhash64("html"), 1 << 40) / (1 << 40)
    sampled_pages = (
        pages.selectExpr("string(html)")
        .dropna()
        .filter(uniform_hash < sample_rate)
        .distinct()
    )
    return map_batches(sampled_pages, label_batches, "html STRING, text STRING").filter(
        "text != ''"
    )


def fit_token_weights(labelled: DataFrame) -> TokenWeights:
    """Fit weights on all non-null (`html`, `text`) rows, where `text` is the ground-truth main text.

    Each page is also counted as if it had no content or boilerplate markup, since some pages have
    none. Unseen token types fall back to the prior, so even an empty input gives usable weights.
    """

    def count_tokens(batches: BatchIterator) -> BatchIterator:
        main_counts, total_counts = Counter(), Counter()
        for batch in batches:
            for html, text in zip(*batch.columns):
                for token, is_main_text in _label_tokens(
                    tokenize(html.as_py()), text.as_py()
                ):
                    for setting in {token.setting, token.zone}:
                        total_counts[setting, token.name] += _token_size(token)
                        main_counts[setting, token.name] += (
                            _token_size(token) * is_main_text
                        )
        if total_counts:
            columns = map(
                list,
                zip(*((*key, main_counts[key], n) for key, n in total_counts.items())),
            )
            yield pa.record_batch(
                dict(zip(("setting", "name", "inside", "seen"), columns))
            )

    pages = labelled.selectExpr("string(html)", "string(text)").dropna()
    counts = map_batches(
        pages, count_tokens, "setting STRING, name STRING, inside BIGINT, seen BIGINT"
    )
    # Safe to collect: settings and names come from fixed lists, giving a few hundred rows at most.
    totals = counts.groupBy("setting", "name").sum("inside", "seen").collect()
    return TokenWeights({tuple(row[:2]): tuple(row[2:]) for row in totals})


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add `text`, the highest-scoring span of each row's full `html`, with boilerplate removed.

    Character references are decoded, and whitespace and block boundaries collapse to single spaces.
    Null pages and pages with only boilerplate words give an empty string. Ties go to the first
    span. Rows are processed independently, in time linear in their length, so duplicates are
    preserved and an empty input gives an empty result. An existing `text` column is overwritten.
    """
    ship_package_to_executors(pages.sparkSession)

    @arrow_udf("STRING")
    def main_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_weight = cache(weights.of)

        def extract(html: str | None) -> str:
            tokens = tokenize(html or "")
            scores = (
                get_weight(token.setting, token.name) * _token_size(token)
                for token in tokens
            )
            return render(tokens[find_max_subarray(scores)])

        for batch in batches:
            for row_slice in slice_by_text_bytes(batch, 1 << 22):
                yield pa.array(map(extract, batch[row_slice].to_pylist()), pa.string())

    return pages.withColumn("text", main_text_udf(col("html").cast("string")))


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), or an empty one if none is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_slice = slice(start, end)
            best_sum = running_sum
    return best_slice


def _token_size(token: Token) -> int:
    return token.words if token.name.startswith("#") else 1


def _prior_probability(setting: str, name: str) -> float:
    if setting == "core":
        return (
            0.95 if name.removeprefix("#") in PROSE_BLOCK_TAGS | EMPHASIS_TAGS else 0.9
        )
    if setting == "margin":
        return 0.7 if name in PROSE_BLOCK_TAGS | EMPHASIS_TAGS else 0.1
    return 1 - _EPSILON if setting == "article" else _EPSILON


def _label_tokens(tokens: list[Token], text: str) -> Iterator[tuple[Token, bool]]:
    """Yield (token, is in the ground-truth text) pairs, skipping tags at that text's boundaries."""
    expected_text = " ".join(text.split())
    match_flags = [
        token.setting != "aside" and render([token]) in expected_text
        for token in tokens
    ]
    main_span = find_max_subarray(
        token.words * (1 if is_match else 0 if token.setting == "aside" else -1)
        for token, is_match in zip(tokens, match_flags)
    )
    text_indices = [i for i, token in enumerate(tokens) if token.words]
    prev_text_idx = max((i for i in text_indices if i < main_span.start), default=-1)
    next_text_idx = min(
        (i for i in text_indices if i >= main_span.stop), default=len(tokens)
    )
    for i, token in enumerate(tokens):
        in_span = main_span.start <= i < main_span.stop
        if _token_size(token) and (in_span or not prev_text_idx < i < next_text_idx):
            yield token, in_span and match_flags[i]
