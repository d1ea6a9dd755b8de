import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import read_stored_rows, with_conflicting_columns
from tests.support import collect_row_multiset, make_df, collect_rows
from tillstream.llm.plans import URL_RULES, url_verdicts
from tillstream.llm.url_filter import RuleShard, build_rule_index, classify_urls

RULES_SCHEMA = "host STRING, path STRING, verdict STRING"
RESULT_COLUMNS = ("host", "path", "rule", "verdict")

# All URLs in this module are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x/",
    "://",
    "http://A.B",
    "http://a.b?q=/x/#/y",
    "http://xa.b/x",
    "http://É.a.b/x/é\n/y?next=http://c.c/",
    "http://me@a.b:80/x/",
    "http://" + "a." * 20_000 + "b/" + "x/" * 50_000,
]


def brute_force_verdict(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


@pytest.mark.parametrize(
    "settings", [{}, {"shard_bytes": 100}, {"max_shipped_bytes": 0}]
)
def test_verdicts_match_brute_force_for_each_index_strategy(spark, settings):
    rng = random.Random(2)

    def random_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 3)))
        return host, "".join(rng.choices(["/x", "/y", "/"], k=rng.randint(0, 3)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    urls = EDGE_CASE_URLS * 2 + [
        "https://" + "".join(random_host_and_path()) for _ in range(300)
    ]
    pages_df = with_conflicting_columns(make_df(spark, "url STRING", zip(urls)))
    index = build_rule_index(make_df(spark, RULES_SCHEMA, rules), **settings)
    expected = Counter(brute_force_verdict(url, rules) for url in urls)
    assert (
        collect_row_multiset(classify_urls(pages_df, index), *RESULT_COLUMNS)
        == expected
    )
    assert (index.shard_files is None) == ("max_shipped_bytes" in settings)


def test_rule_join_avoids_skew_on_hot_domain(spark, join_shares):
    index = build_rule_index(
        make_df(spark, RULES_SCHEMA, [("b", "/", "block")]), max_shipped_bytes=0
    )
    pages_df = make_df(
        spark, "url STRING", [(f"h://a{number}.b/x",) for number in range(600)]
    )
    assert collect_row_multiset(classify_urls(pages_df, index), "rule", "verdict") == {
        ("b/", "block"): 600
    }
    assert join_shares["rule"] < 0.25


def test_hash_collisions_are_resolved_by_rule_text(tmp_path):
    rules = pa.table(
        {"digest": [7, -3, 7, 7], "rule": list("abcd"), "blocks": [True] * 4}
    )
    (tmp_path / "shard").write_bytes(RuleShard.file_content(rules))
    shard = RuleShard(str(tmp_path / "shard"))
    indices = shard.find(np.array([7, 7, 7, -3, 8, -9]), pa.array(list("dxabab")))
    matched_rules = [
        shard.rules["rule"][idx].as_py() if idx >= 0 else None for idx in indices
    ]
    assert matched_rules == ["d", None, "a", "b", None, None]


def test_malformed_rules_are_normalized_or_ignored(spark):
    rules = [
        ("A.b", None, "block"),
        ("c", "x", "allow"),
        (None, "/", "block"),
        ("d", "/", None),
    ]
    pages_df = make_df(spark, "url STRING", zip(["h://a.b", "h://c/xy", "h://d/"]))
    result_df = classify_urls(
        pages_df, build_rule_index(make_df(spark, RULES_SCHEMA, rules)), default="block"
    )
    expected = [("a.b", "block"), ("c/x", "allow"), (None, "block")]
    assert collect_rows(result_df, "rule", "verdict") == expected


def test_handles_empty_rules_and_pages(spark):
    index = build_rule_index(make_df(spark, RULES_SCHEMA, []))
    pages_df = make_df(spark, "url STRING", [("h://a/",)])
    assert collect_rows(classify_urls(pages_df, index), *RESULT_COLUMNS) == [
        ("a", "/", None, "allow")
    ]
    assert collect_rows(classify_urls(pages_df.limit(0), index)) == []


def test_stored_pages_match_brute_force(spark, data_dir):
    rules = collect_rows(spark.sql(URL_RULES))
    pages = read_stored_rows(data_dir, "pages")
    expected = [
        (page["page_id"], *brute_force_verdict(page["url"], rules)) for page in pages
    ]
    assert sorted(collect_rows(url_verdicts(spark, f"{data_dir}/sf0.01"))) == sorted(
        expected
    )
    assert {row[-1] for row in expected} == {"allow", "block"}
