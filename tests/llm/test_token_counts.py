import random
from collections import Counter
from functools import partial

import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows
from tillstream.llm.token_counts import TokenRollup, count_tokens
from tillstream.llm.tokenizing import get_tokenizer_path
from tillstream.sources.keyed_table import KeyedTable


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path / "rollup"))


def count_document_words(spark, rows):
    return count_tokens(make_documents_df(spark, rows), {"words": None})


def reference_token_totals(rows, tokenizer_name="words", tokenize=str.split):
    doc_counts, token_counts = Counter(), Counter()
    for _, text, lang, source in rows:
        doc_counts[source, lang] += 1
        token_counts[source, lang] += len(tokenize(text or ""))
    return {
        (*group, tokenizer_name, doc_counts[group], token_counts[group])
        for group in doc_counts
    }


def test_totals_match_full_recount_after_each_batch(spark, rollup):
    rng, corpus = random.Random(1), {}
    for batch_id in range(4):
        upserted_rows = [
            (
                doc_id,
                prose(rng.random(), rng.randrange(9)),
                rng.choice(["en", None]),
                rng.choice("abc"),
            )
            for doc_id in rng.sample(range(12), 6)
        ]
        deleted_ids = [*rng.choices(range(14), k=4), None]
        deletes_df = make_df(spark, "doc_id BIGINT", zip(deleted_ids))
        assert rollup.commit(
            f"batch-{batch_id}", count_document_words(spark, upserted_rows), deletes_df
        )
        corpus = {
            doc_id: row for doc_id, row in corpus.items() if doc_id not in deleted_ids
        }
        corpus |= {row[0]: row for row in upserted_rows}
        assert set(collect_rows(rollup.totals())) == reference_token_totals(
            corpus.values()
        )

    rollup.commit("purge", deletes=make_df(spark, "doc_id BIGINT", zip(corpus)))
    assert collect_rows(rollup.totals()) == []


def test_commit_is_idempotent_across_crashes_and_replays(spark, rollup, monkeypatch):
    first_batch = [(1, "a b", "en", "web")]
    second_batch = [(1, "a b c", "en", "web")]
    rollup.commit("first", count_document_words(spark, first_batch))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *args, **kwargs: 1 / 0)
        rollup.commit("second", count_document_words(spark, second_batch))
    assert set(collect_rows(rollup.totals())) == reference_token_totals(first_batch)

    reopened = TokenRollup(spark, rollup.path)
    assert reopened.commit("second", count_document_words(spark, second_batch))
    assert not reopened.commit("second", count_document_words(spark, second_batch))
    assert not reopened.commit("first", count_document_words(spark, first_batch))
    assert set(collect_rows(rollup.totals())) == reference_token_totals(second_batch)


def test_edge_case_rows_are_counted_per_tokenizer_version(spark, rollup):
    tokenizer_paths = {
        name: get_tokenizer_path(name) for name in ("byte_bpe_50k", "word_bpe_49k")
    }
    rollup.commit(
        "odd",
        count_tokens(
            with_conflicting_columns(make_documents_df(spark, make_edge_case_rows())),
            tokenizer_paths,
        ),
    )
    expected = set()
    for name, path in tokenizer_paths.items():
        encode = partial(Tokenizer.from_file(path).encode, add_special_tokens=False)
        expected |= reference_token_totals(set(make_edge_case_rows()), name, encode)
    assert set(collect_rows(rollup.totals())) == expected


def test_empty_batch_is_recorded_as_committed(spark, rollup):
    assert collect_rows(rollup.totals()) == []
    assert rollup.commit(
        "nothing", count_document_words(spark, [])
    ) and not rollup.commit("nothing")
    assert collect_rows(rollup.totals()) == []
