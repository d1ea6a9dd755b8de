import numpy as np
import pytest

from tests.llm.support import (
    make_documents_df,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tillstream.llm.language import (
    LanguageCodeModel,
    generate_codewords,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tillstream.llm.plans import document_languages

# Syllables used to generate text in each synthetic language.
SYLLABLES_BY_LANGUAGE = {
    "aa": "ka lo mi nu pe ra",
    "bb": "sch ung ein ber ra keit",
    "cc": "eau que ré tion lo ette",
    "dd": "да ни ко ст ова при",
    "ee": "の に は 日 本 語",
    "ff": "th ing wh ly ed pe",
    "gg": "zz gli cci one mi etto",
}


def make_labelled_rows(languages):
    return [
        (n, prose(n, 60, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for lang in languages
        for n in range(20)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "aa"), (2, "no label", None), (None, "123", "aa")]
    docs = make_documents_df(
        spark, make_labelled_rows(SYLLABLES_BY_LANGUAGE) + invalid_rows
    )
    return fit_language_model(with_conflicting_columns(docs))


@pytest.mark.parametrize(
    "languages, distance", [(2, 1), (3, 2), (4, 4), (5, 8), (12, 7), (200, 8)]
)
def test_codewords_meet_min_hamming_distance(languages, distance):
    codewords = generate_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert distances.min() >= distance
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decode_corrects_single_bit_errors():
    codewords = generate_codewords(4)
    decoder = LanguageCodeModel(
        "abcd", codewords, np.zeros(0), np.full(codewords.shape, 1 / 7)
    )
    for language_index, codeword in enumerate(codewords):
        corrupted_margins = 3.0 * codeword * (1 - 2 * np.eye(7))
        assert (
            decoder.decode(corrupted_margins).argmax(axis=1) == language_index
        ).all()


def test_identifies_language_of_unseen_short_texts(spark, model):
    rows = [
        (n, prose(n, 4, syllables).upper(), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for n in range(50, 80)
    ]
    predictions = collect_rows(
        identify_languages(make_documents_df(spark, rows), model), "lang", "lang_pred"
    )
    assert np.mean([label == predicted for label, predicted in predictions]) > 0.97


def test_identify_and_drop_handle_edge_case_rows(spark, model):
    mixed_language_text = (
        prose(1, 3000, SYLLABLES_BY_LANGUAGE["aa"])
        + " "
        + prose(2, 60_000, SYLLABLES_BY_LANGUAGE["cc"])
    )
    texts = [
        None,
        "",
        "12 + 3.5 = ½ 😀",
        mixed_language_text,
        "kalomi nuka",
        "kalomi nuka",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    predictions = collect_rows(
        identify_languages(docs, model), "lang_pred", "score", "ambiguous"
    )
    assert predictions[:3] == [("und", 0.0, False)] * 3
    assert [lang for lang, score, _ in predictions[3:] if score > 0.9] == [
        "cc",
        "aa",
        "aa",
    ]
    identified_df = drop_unidentified(docs, model)
    assert (
        identified_df.columns == docs.columns
        and collect_rows(identified_df) == collect_rows(docs)[3:]
    )


def test_plan_has_single_udf_call_and_no_shuffle(spark, model, capsys):
    identify_languages(make_documents_df(spark, [(1, "kalo")]), model).explain()
    plan = capsys.readouterr().out
    assert plan.count("language_of(") == 1 and "Exchange" not in plan


def test_margins_do_not_depend_on_batching(model):
    texts = [prose(n, 5000, SYLLABLES_BY_LANGUAGE["bb"]) for n in range(5)] + ["", "ra"]
    unbatched_margins = np.vstack([model.margins([text])[0] for text in texts])
    assert model.margins(texts)[0] == pytest.approx(unbatched_margins)


def test_tie_is_ambiguous_and_resolves_to_first_label(spark, model):
    codewords = generate_codewords(2)
    zero_weight_model = LanguageCodeModel(
        ["aa", "bb"], codewords, 0 * model.weights[:1], np.ones(codewords.shape)
    )
    docs = make_documents_df(spark, [(1, "anything")])
    predictions = collect_rows(
        identify_languages(docs, zero_weight_model), "lang_pred", "score", "ambiguous"
    )
    assert predictions == [("aa", 0.5, True)]
    assert collect_rows(drop_unidentified(docs, zero_weight_model)) == []


@pytest.mark.parametrize(
    "languages, verdict", [([], ("und", 0.0)), (["aa"], ("aa", 1.0))]
)
def test_fewer_than_two_languages_gives_constant_prediction(spark, languages, verdict):
    model = fit_language_model(make_documents_df(spark, make_labelled_rows(languages)))
    docs = make_documents_df(spark, [(1, "anything")])
    assert collect_rows(identify_languages(docs, model), "lang_pred", "score") == [
        verdict
    ]
    assert drop_unidentified(docs, model).count() == 1
    assert collect_rows(identify_languages(make_documents_df(spark, []), model)) == []


def test_identifies_language_of_held_out_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(data_dir, "documents")
    }
    predictions = document_languages(spark, f"{data_dir}/sf0.01").collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
