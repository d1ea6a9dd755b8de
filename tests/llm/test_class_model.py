import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    reference_split_words,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tillstream.llm import word_classes
from tillstream.llm.class_model import (
    get_word_classes,
    fit_class_model,
    score_documents,
)
from tillstream.llm.plans import class_model_scores
from tillstream.llm.word_classes import WordClasses, find_best_class
from tillstream.llm.words import END_TOKEN

# Synthetic grammar: each sentence has one word from each class, in this order.
WORD_CLASSES = [
    ("the", "a", "some"),
    ("cat", "dog", "bird", "fish"),
    ("runs", "eats", "sleeps"),
]


def generate_sentences(seed, num_sentences):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(class_words)
        for _ in range(num_sentences)
        for class_words in WORD_CLASSES
    )


TRAINING_ROWS = [
    (n, generate_sentences(n, 10), "xx", "web") for n in range(1000, 1060)
] + make_edge_case_rows(30)


def reference_tokenize(text):
    return [*reference_split_words(text), END_TOKEN]


def reference_unigram_stats(text, counts):
    tokens = reference_tokenize(text)
    denominator = counts.total() + len(counts) + 1
    base_score = pytest.approx(
        sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        counts.total(),
        base_score,
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, TRAINING_ROWS)
    ).repartition(3)
    return fit_class_model(
        docs, classes=6, passes=20, max_own_terms=12, lexicon_size=12
    )


def get_token_classes(model, tokens):
    return model.classes.of_term[model.lexicon.value.look_up(pa.array(tokens))[1]]


def test_clustering_separates_word_classes(model):
    class_by_word = dict(collect_rows(get_word_classes(model), "word", "word_class"))
    classes = [
        {class_by_word[word] for word in class_words} for class_words in WORD_CLASSES
    ]
    assert all(a.isdisjoint(b) for a, b in pairwise([*classes, classes[0]]))


@pytest.mark.parametrize("merged_in_two_steps", [False, True])
def test_class_bigram_counts_cover_all_documents(
    spark, model, monkeypatch, merged_in_two_steps
):
    if merged_in_two_steps:
        monkeypatch.setattr(word_classes, "_TOKENS_PER_MERGE", 500)
        model = fit_class_model(
            make_documents_df(spark, TRAINING_ROWS).repartition(4), classes=6, passes=0
        )
    expected = np.zeros((6, 6))
    for _, text, *_ in TRAINING_ROWS:
        for bigram in pairwise(
            get_token_classes(model, [END_TOKEN, *reference_tokenize(text)])
        ):
            expected[bigram] += 1
    assert (model.classes.bigrams == expected).all()


def test_next_word_probabilities_sum_to_one(model):
    words, counts = zip(*collect_rows(model.vocabulary))
    oov_classes = model.classes.of_term[model.lexicon.value.own_terms :]
    classes = np.concatenate([get_token_classes(model, words), oov_classes])
    emissions = np.concatenate([np.add(counts, 1), np.ones(len(oov_classes))])
    probs = (
        model.transitions()[:, classes] * emissions / model.emission_totals()[classes]
    )
    assert probs.sum(axis=1) == pytest.approx(1)


def test_edge_case_scores_match_reference_formula(spark, model):
    rows = [
        *make_edge_case_rows(),
        (7000, generate_sentences(1, 3) + " unheard of", "xx", "web"),
    ]
    counts = Counter(
        token for _, text, *_ in TRAINING_ROWS for token in reference_tokenize(text)
    )
    transitions = model.transitions()
    emission_totals = model.emission_totals()
    actual = collect_rows(
        score_documents(with_conflicting_columns(make_documents_df(spark, rows)), model)
    )
    assert len(actual) == len(rows)
    metrics_by_id = {doc_id: metrics for doc_id, *metrics in actual}
    for doc_id, text, *_ in rows:
        tokens = reference_tokenize(text)
        token_transitions = zip(
            tokens, pairwise(get_token_classes(model, [END_TOKEN, *tokens]))
        )
        probs = (
            transitions[a, b] * (counts[token] + 1) / emission_totals[b]
            for token, (a, b) in token_transitions
        )
        score = sum(map(math.log10, probs))
        perplexity = pytest.approx(10 ** (-score / len(tokens)))
        assert metrics_by_id[doc_id] == [
            *reference_unigram_stats(text, counts),
            pytest.approx(score),
            perplexity,
        ]


def test_frequent_word_too_long_for_lexicon_does_not_skew_join(spark, join_shares):
    texts = [f"word{n} other{n} {'=' * 80}" for n in range(600)]
    docs = make_documents_df(spark, enumerate(texts))
    counts = Counter(reference_tokenize(" ".join(texts)))
    counts[END_TOKEN] = len(texts)
    scores_df = score_documents(
        docs, fit_class_model(docs, passes=0, max_own_terms=1, lexicon_size=1)
    )
    assert {row[0]: row[1:5] for row in collect_rows(scores_df)} == {
        n: reference_unigram_stats(text, counts) for n, text in enumerate(texts)
    }
    assert join_shares["word"] < 0.25


def test_every_word_meeting_min_count_gets_dedicated_term(spark):
    text = " ".join(f"{n}ing" for n in range(70_000))
    model = fit_class_model(
        make_documents_df(spark, enumerate([text] * 10 + ["seldom"])), passes=0
    )
    assert model.lexicon.value.own_terms == 1 + 70_000
    class_by_word = dict(collect_rows(get_word_classes(model), "word", "word_class"))
    expected = np.zeros((64, 64))
    for doc_text, num_copies in ((text, 10), ("seldom", 1)):
        for bigram in pairwise(
            class_by_word[token] for token in [END_TOKEN, *reference_tokenize(doc_text)]
        ):
            expected[bigram] += num_copies
    assert (model.classes.bigrams == expected).all()


def test_out_of_lexicon_words_are_clustered_and_scored_by_context(spark):
    # All grammar words get the same suffix, and two are too long for the lexicon at any size.
    spelling = {
        word: f"{word}ing" for class_words in WORD_CLASSES for word in class_words
    }
    spelling |= {word: f"{word * 30}ing" for word in ("cat", "runs")}
    texts = [
        " ".join(map(spelling.get, generate_sentences(n, 10).split())) + f" odd{n}"
        for n in range(60)
    ]
    docs = make_documents_df(spark, enumerate([*texts, "", "odd1"])).repartition(3)
    small_model, large_model = (
        fit_class_model(docs, classes=6, lexicon_size=size) for size in (2, 1000)
    )
    class_by_word = dict(
        collect_rows(get_word_classes(small_model), "word", "word_class")
    )
    assert class_by_word == dict(
        collect_rows(get_word_classes(large_model), "word", "word_class")
    )
    classes = [
        {class_by_word[spelling[word]] for word in class_words}
        for class_words in WORD_CLASSES
    ]
    assert all(a.isdisjoint(b) for a, b in pairwise([*classes, classes[0]]))

    counts = dict(collect_rows(small_model.vocabulary))
    scaled_transitions = small_model.transitions() / small_model.emission_totals()
    scores = dict(collect_rows(score_documents(docs, small_model), "doc_id", "score"))
    for n, text in enumerate(texts):
        bigrams = pairwise([END_TOKEN, *reference_tokenize(text)])
        probs = (
            scaled_transitions[class_by_word[a], class_by_word[b]] * (counts[b] + 1)
            for a, b in bigrams
        )
        assert scores[n] == pytest.approx(sum(map(math.log10, probs)))


def test_word_order_affects_class_model_but_not_unigram_baseline(spark, model):
    text = generate_sentences(2, 5)
    docs = make_documents_df(spark, [(1, text), (2, " ".join(reversed(text.split())))])
    original_row, reversed_row = (
        score_documents(docs, model).orderBy("doc_id").collect()
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > original_row.base_score > reversed_row.score


@pytest.mark.parametrize("seed", range(5))
def test_find_best_class_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    term_ids = rng.integers(0, 9, 400) ** 2 // 8
    class_by_term = np.array([0, *rng.integers(1, 4, 8)])

    def build_word_classes(assignment):
        bigrams = np.zeros((4, 4))
        np.add.at(bigrams, (assignment[np.roll(term_ids, 1)], assignment[term_ids]), 1)
        return WordClasses(assignment, bigrams)

    for term in set(term_ids) - {0}:
        contexts = np.array([2 * np.roll(term_ids, 1), 2 * np.roll(term_ids, -1) + 1])[
            :, term_ids == term
        ]
        best_class = find_best_class(
            term,
            *np.unique(contexts, return_counts=True),
            build_word_classes(class_by_term),
        )
        assignments = (
            np.where(np.arange(9) == term, target, class_by_term)
            for target in (1, 2, 3)
        )
        log_likelihoods = [
            build_word_classes(assignment).log_likelihood for assignment in assignments
        ]
        assert log_likelihoods[best_class - 1] == pytest.approx(max(log_likelihoods))


def test_fit_and_score_handle_empty_input(spark):
    empty_model = fit_class_model(make_documents_df(spark, []))
    assert (
        collect_rows(score_documents(make_documents_df(spark, []), empty_model)) == []
    )
    (row,) = score_documents(
        make_documents_df(spark, [(1, "two words")]), empty_model
    ).collect()
    assert row[:5] == (1, 3, 0, 0, 0.0) and -20 < row.score < 0


def test_model_beats_exact_unigram_baseline_on_held_out_documents(spark, data_dir):
    texts = {
        d["doc_id"]: d["text"]
        for d in read_stored_rows(data_dir, "documents", "sf0.001")
    }
    held_out_ids = {n for n in texts if zlib.crc32(str(n).encode()) % 7 == 2}
    counts = Counter(
        token
        for n in texts.keys() - held_out_ids
        for token in reference_tokenize(texts[n])
    )
    actual = class_model_scores(spark, f"{data_dir}/sf0.001").collect()
    assert {row.doc_id: row[1:6] for row in actual} == {
        n: (n in held_out_ids, *reference_unigram_stats(text, counts))
        for n, text in texts.items()
    }
    gains = [row.score - row.base_score for row in actual if row.held_out]
    assert sum(gains) > 0.1 * sum(row.n_tokens for row in actual if row.held_out)
