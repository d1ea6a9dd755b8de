from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import prose, with_conflicting_columns
from tests.support import make_df, collect_rows
from tillstream.llm.transcripts import fit_role_model, parse_transcripts, viterbi

LABELLED_SCHEMA = (
    "transcript STRING, turn_starts ARRAY<STRUCT<line: INT, role: STRING>>"
)

# All chat turns in this module are synthetic test data.
CHAT_TURNS = [
    ("user", "How do I boil an egg?"),
    ("assistant", "Heat some water.\nThen wait ten minutes."),
    ("user", "And a soft one?"),
    ("assistant", "Wait six."),
]


def format_transcript(marker, speaker_names, separator="\n", chat=CHAT_TURNS):
    return separator.join(
        marker.format(speaker_names[role == "assistant"]) + text for role, text in chat
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_role_model(spark.createDataFrame([], LABELLED_SCHEMA))


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_most_likely_path(seed):
    rng = np.random.default_rng(seed)
    transitions = rng.normal(size=(4, 3))
    emissions = rng.normal(size=(6, 3))

    def score_path(path):
        transition_score = sum(transitions[step] for step in pairwise([-1, *path]))
        return transition_score + emissions[range(6), path].sum()

    assert tuple(viterbi(transitions, emissions)) == max(
        product(range(3), repeat=6), key=score_path
    )


@pytest.mark.parametrize(
    "marker", ["{}: ", "[{}] ", "### {}\n", "**{}:** ", "12:30 <{}> "]
)
@pytest.mark.parametrize(
    "names", [("User", "Assistant"), ("HUMAN", "AI"), ("Sam", "Robin")]
)
@pytest.mark.parametrize("gap", ["\n", "\r\n\r\n"])
def test_assigns_roles_to_known_and_unknown_speakers(model, marker, names, gap):
    assert model.turns(format_transcript(marker, names, gap)) == CHAT_TURNS


@pytest.mark.parametrize(
    "template",
    ["<|{}|>\n{}</s>", "<|{}|>\n{}\n<|end|>", "<start_of_turn>{}\n{}<end_of_turn>"],
)
def test_strips_end_of_turn_tokens_from_other_chat_templates(model, template):
    assert (
        model.turns("\n".join(template.format(*turn) for turn in CHAT_TURNS))
        == CHAT_TURNS
    )


def test_infers_turn_with_missing_speaker_marker(model):
    transcript = format_transcript("{}: ", ("User", "Assistant"), "\n\n").replace(
        "Assistant: Heat", "Heat"
    )
    assert model.turns(transcript) == CHAT_TURNS


def test_quoted_markers_and_labels_do_not_start_new_turn(model):
    answer = "Like this:\n```\nUser: hello\n```\nNote: that was an example."
    chat = [CHAT_TURNS[0], ("assistant", answer), *CHAT_TURNS[2:]]
    assert (
        model.turns(format_transcript("{}: ", ("User", "Assistant"), "\n\n", chat))
        == chat
    )


def test_learns_speaker_names_and_turn_order_from_labelled_transcripts(spark, model):
    def make_transcript(seed):
        return f"Clerk: {prose(seed, 8)}\nCaller: {prose(-seed, 8)}"

    rows = [(make_transcript(n), [(0, "assistant"), (1, "user")]) for n in range(100)]
    invalid_rows = [
        (None, []),
        ("x", None),
        ("x", [None]),
        ("x", [(0, None)]),
        ("x", [(3, "user")]),
    ]
    trained_model = fit_role_model(
        spark.createDataFrame(rows + invalid_rows, LABELLED_SCHEMA)
    )
    assert [role for role, _ in trained_model.turns(make_transcript(200))] == [
        "assistant",
        "user",
    ]
    assert [role for role, _ in model.turns(make_transcript(200))] == [
        "user",
        "assistant",
    ]


def test_canonical_format_round_trips(spark, model):
    transcripts_df = make_df(
        spark, "transcript STRING", [(format_transcript("{}: ", ("Q", "A")),)]
    )
    ((text,),) = collect_rows(parse_transcripts(transcripts_df, model), "text")
    assert text == "".join(
        f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in CHAT_TURNS
    )
    assert model.turns(text) == CHAT_TURNS


def test_parses_edge_case_transcripts(spark, model):
    long_chat = format_transcript("{}: ", ("User", "Assistant"), chat=CHAT_TURNS * 2000)
    transcripts = [
        None,
        "",
        " \n",
        "Hi?",
        "Hi?",
        "User: a<|im_end|>b\nAssistant:",
        long_chat,
    ]
    transcripts_df = with_conflicting_columns(
        make_df(spark, "transcript STRING, text STRING", zip(transcripts))
    )
    turns, texts = zip(
        *collect_rows(parse_transcripts(transcripts_df, model), "turns", "text")
    )
    assert list(map(len, turns)) == [0, 0, 0, 1, 1, 2, 8000]
    assert texts[:4] == ("", "", "", "<|im_start|>user\nHi?<|im_end|>\n")
    assert texts[5].count("<|im_end|>") == 2
    assert collect_rows(parse_transcripts(transcripts_df.limit(0), model)) == []
