"""Compare the iterative graph algorithms with exact solutions."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.support import make_event, events, collect_rows
from tillstream.operators.identity import resolve_identities
from tillstream.operators.journeys import compute_pagerank, purchase_probability
from tillstream.scratch import IterationCheckpointer
from tillstream.sources.tables import read_table


def make_path_events(paths):
    """Build one session per path string, where '$' is a purchase and any other character a click."""
    return [
        make_event(
            "purchase" if page == "$" else "click",
            step,
            session_id=str(n),
            product_id=page,
        )
        for n, path in enumerate(paths)
        for step, page in enumerate(path)
    ]


@pytest.fixture(params=["stored", "awkward", "dead ends, loops and a chain"])
def clicks(request, spark, data_dir, awkward_tables):
    if request.param == "stored":
        return read_table(spark, f"{data_dir}/sf0.01", "shop_events")
    request.getfixturevalue("small_keys_are_hot")
    if request.param == "awkward":
        return read_table(spark, awkward_tables, "shop_events")
    paths = [
        "abcdefghijklmn$",
        "ab",
        "ab",
        "xyx",
        "yyyz",
        "q",
        "r$",
        "$",
        "stst$",
        "tsz",
    ]
    return events(spark, make_path_events(paths))


def get_observed_transitions(events_df):
    """Return the clicked products, their transition counts, and their 'left'/'bought' exit counts."""
    columns = ("event_time", "arrival_id", "session_id", "product_id", "event_type")
    paths = defaultdict(list)
    converted_sessions = set()
    for _, _, session, product, event_type in sorted(
        collect_rows(events_df.select(*columns).dropna())
    ):
        if event_type == "click":
            paths[session].append(product)
        elif event_type == "purchase":
            converted_sessions.add(session)
    products = sorted({product for path in paths.values() for product in path})
    index = {product: i for i, product in enumerate(products)}
    transition_counts = np.zeros((len(index), len(index)))
    exit_counts = np.zeros((len(index), 2))
    for session, path in paths.items():
        for source, target in pairwise(path):
            transition_counts[index[source], index[target]] += 1
        exit_counts[index[path[-1]], int(session in converted_sessions)] += 1
    return products, transition_counts, exit_counts


def assert_exact_probabilities(events_df):
    products, transition_counts, exit_counts = get_observed_transitions(events_df)
    click_counts = transition_counts.sum(axis=1) + exit_counts.sum(axis=1)
    exact = np.linalg.solve(
        np.diag(click_counts) - transition_counts, exit_counts[:, 1]
    ).round(12)
    result = purchase_probability(events_df).toArrow()
    assert dict(collect_rows(result, "product_id", "clicks")) == dict(
        zip(products, click_counts)
    )
    probabilities = dict(collect_rows(result, "product_id", "purchase_probability"))
    assert probabilities == pytest.approx(dict(zip(products, exact)), rel=0.01, abs=0)


def test_pagerank_is_within_one_percent(clicks):
    products, transition_counts, _ = get_observed_transitions(clicks)
    np.fill_diagonal(transition_counts, 0)
    transition_counts[transition_counts.sum(axis=1) == 0] = 1
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    teleport_vector = np.full(len(products), 0.15 / len(products))
    exact = np.linalg.solve(
        np.eye(len(products)) - 0.85 * transition_matrix.T, teleport_vector
    )
    scores = dict(collect_rows(compute_pagerank(clicks)))
    assert scores == pytest.approx(dict(zip(products, exact)), rel=0.01, abs=0)
    assert sum(scores.values()) == pytest.approx(1)


def test_purchase_probability_is_within_one_percent(clicks):
    assert_exact_probabilities(clicks)


def test_solver_converges_with_crawler_in_two_page_cycle(spark):
    paths = ["xy" * 20_000 + "$", "x", "ax", "ab", "ab$", "ba"]
    assert_exact_probabilities(events(spark, make_path_events(paths)))


def test_solver_converges_with_crawler_in_long_cycle(spark):
    cycle = "".join(map(chr, range(0x4E00, 0x4E00 + 200)))
    paths = ["a" + cycle * 20 + "$", "ab", "ab$", "ba", "bca", "cb$"]
    assert_exact_probabilities(events(spark, make_path_events(paths)))


def test_solver_converges_in_few_iterations_on_long_chain(spark, monkeypatch):
    checkpoint_calls = []
    original_store = IterationCheckpointer.store
    monkeypatch.setattr(
        IterationCheckpointer,
        "store",
        lambda *args: checkpoint_calls.append(1) or original_store(*args),
    )
    chain = "".join(map(chr, range(0x4E00, 0x4E00 + 5000)))
    result = purchase_probability(
        events(spark, make_path_events([chain + "a", "a$", "a$", "ba"]))
    )
    probabilities = dict(collect_rows(result, "product_id", "purchase_probability"))
    assert probabilities == pytest.approx(dict.fromkeys(chain + "ab", 0.5), rel=0.01)
    assert len(checkpoint_calls) <= 20


@pytest.mark.usefixtures("small_keys_are_hot")
def test_identity_resolution_handles_long_chains_and_skewed_sessions(spark):
    chain = [f"chain{i:03d}" for i in range(100)]
    random.Random(2).shuffle(chain)
    sessions = [*pairwise(chain), [f"crowd{i:02d}" for i in range(80)], ["single"]]
    session_events = [
        make_event(session_id=str(n), user_id=user)
        for n, users in enumerate(sessions)
        for user in users
    ]
    sessionless_events = [
        make_event(session_id=session, user_id=user)
        for session in ("", None)
        for user in "ab"
    ]
    expected = [(user, "chain000", 100) for user in chain]
    expected += [(user, "crowd00", 80) for user in sessions[-2]]
    expected += [(user, user, 1) for user in ("single", "a", "b")]
    assert sorted(
        collect_rows(
            resolve_identities(events(spark, session_events + sessionless_events))
        )
    ) == sorted(expected)
