"""Test URL filtering against pure-Python rule matching and brute-force itemset counts."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from skyledger.llm import jobs, url_filter
from skyledger.llm.url_filter import MiningConfig, Rule, classify_urls, mine_rules
from tests.llm import corpus
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string"
EXAMPLES_SCHEMA = "url string, blocked boolean"


def match_listed_rule(url):
    without_scheme = (url or "").partition("://")[2]
    host, slash, path = re.split("[?#]", without_scheme)[0].partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in jobs.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda match: len(match[0]), default=(None, None)),
    )


def assert_listed_rules_hold(classified_rows, pages):
    actual = [
        (r.page_id, r.host, r.path, r.rule, r.rule and r.verdict)
        for r in classified_rows
    ]
    assert_same_rows(
        actual, [(page_id, *match_listed_rule(url)) for page_id, url in pages]
    )
    for row in classified_rows:
        assert row.rule or row.verdict == ("block" if row.mined_rule else "allow")


def make_labeled_examples(count):
    """Yield (url, blocked) pairs, blocking "casino" hosts and "free" hosts with a "download" path."""
    rng = random.Random(count)
    for _ in range(count):
        host_tokens = rng.sample(["casino", "free", "news", "shop", "wiki", "mail"], 2)
        path = rng.choice(["download", "about", "help"])
        is_blocked = "casino" in host_tokens or (
            "free" in host_tokens and path == "download"
        )
        yield f"http://{'-'.join(host_tokens)}.test/{path}/{rng.randrange(99)}", is_blocked


def test_job_applies_listed_rules(spark, data_dirs):
    pages = corpus.read_input_rows(data_dirs["large"], "pages", "page_id", "url")
    classified_rows = jobs.url_verdicts(spark, data_dirs["large"]).collect()
    assert_listed_rules_hold(classified_rows, pages)
    assert {row.verdict for row in classified_rows if not row.rule} == {
        "allow",
        "block",
    }


def test_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "x://ÉX.ORG/es/?a#b",
    ]
    urls += [
        "http://notexample.org/es/",
        "http://A.Example.org/en/12",
        "http://example.org/EN/1",
    ]
    urls += [
        "http://a.com?x=/de/",
        "http://a.com:80/de/",
        "a://b://c.org/",
        "http://a\n.com/fr/\n",
    ]
    urls += [
        "http://a.com/de/" + "/".join(map("".join, combinations("abcdefghijklmnop", 4)))
    ] * 9
    pages = [*enumerate(urls), (None, urls[5]), (None, urls[5]), (5, urls[5])]
    pages_df = corpus.with_conflicting_columns(corpus.table(spark, pages, PAGES_SCHEMA))
    assert_listed_rules_hold(classify_urls(pages_df, jobs.URL_RULES).collect(), pages)


def test_empty_input_with_no_rules(spark):
    assert classify_urls(corpus.table(spark, [], PAGES_SCHEMA), []).isEmpty()


def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(spark):
    examples = list(make_labeled_examples(600))
    total_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in examples:
        first_token, second_token, tld, path = re.findall("[a-z]+", url)[1:]
        tokens = sorted(
            [
                f"host:{first_token}",
                f"host:{second_token}",
                f"host:{tld}",
                f"path:{path}",
            ]
        )
        itemsets = [
            items for size in range(1, 5) for items in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    candidates = [
        items
        for items, support in blocked_counts.items()
        if support >= 10 and support / total_counts[items] >= 0.9
    ]
    minimal_itemsets = [
        items
        for items in candidates
        if not any(set(other) < set(items) for other in candidates)
    ]

    examples_df = corpus.table(
        spark, [*examples, ("http://casino.test", None)], EXAMPLES_SCHEMA
    )
    rules_df = mine_rules(
        examples_df, MiningConfig(min_examples=10, min_confidence=0.9)
    )
    assert_same_rows(
        rules_df.select("items", "support"),
        [(list(i), blocked_counts[i]) for i in minimal_itemsets],
    )
    assert sorted(minimal_itemsets) == [
        ("host:casino",),
        ("host:free", "path:download"),
    ]


@pytest.mark.parametrize(
    "telling_tokens, broadcast_rules", [(1, 0), (3, 10**5), (7, 10**5)]
)
def test_mined_rules_are_independent_of_fp_growth_token_limit(
    spark, monkeypatch, telling_tokens, broadcast_rules
):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_RULES", broadcast_rules)
    rng = random.Random(0)
    examples = []
    total_counts = Counter()
    blocked_counts = Counter()
    for _ in range(400):
        tokens = sorted(rng.sample("abcdefghijkl", rng.randint(1, 7)))
        is_blocked = {"a", "b"} <= set(tokens) or {"j", "k", "l"} <= set(tokens)
        examples.append(("http:///" + "/".join(tokens), is_blocked))
        itemsets = [
            items for size in range(1, 8) for items in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    candidates = [
        items
        for items, support in blocked_counts.items()
        if support >= 8 and support / total_counts[items] >= 0.9
    ]
    minimal_itemsets = [
        items
        for items in candidates
        if not any(set(other) < set(items) for other in candidates)
    ]

    config = MiningConfig(
        min_examples=8, min_confidence=0.9, telling_tokens=telling_tokens
    )
    rules_df = mine_rules(corpus.table(spark, examples, EXAMPLES_SCHEMA), config)
    expected = [
        ([f"path:{token}" for token in items], blocked_counts[items])
        for items in minimal_itemsets
    ]
    assert_same_rows(rules_df.select("items", "support"), expected)
    assert {("a", "b"), ("j", "k", "l")} <= set(minimal_itemsets)


def test_mines_rule_when_urls_share_many_tokens(spark):
    shared_path = "/".join(map("".join, combinations("abcdefghij", 2)))
    examples = [
        (f"http://x.y/{shared_path}", True),
        (f"http://other/{shared_path}", False),
    ] * 9
    examples += [("http://x", False), ("http://y", False)] * 30
    examples += [(f"http://{host}/{shared_path}", False) for host in "xy"]
    rules_df = mine_rules(corpus.table(spark, examples, EXAMPLES_SCHEMA))
    assert_same_rows(rules_df.select("items", "support"), [(["host:x", "host:y"], 9)])


def test_mined_rules_classify_unseen_urls_and_listed_rules_take_precedence(spark):
    examples_df = corpus.table(spark, list(make_labeled_examples(600)), EXAMPLES_SCHEMA)
    unseen_examples = [*make_labeled_examples(100), ("http://casino.museum/", False)]
    pages_df = corpus.table(
        spark, [(i, url) for i, (url, _) in enumerate(unseen_examples)], PAGES_SCHEMA
    )
    classified_df = classify_urls(pages_df, [Rule("allow", "Museum")], examples_df)
    assert_same_rows(
        classified_df.selectExpr("url", "verdict = 'block'"), unseen_examples
    )


def test_mines_no_rules_when_all_examples_are_blocked(spark):
    assert mine_rules(
        corpus.table(spark, [("http://a.test/b", True)] * 9, EXAMPLES_SCHEMA)
    ).isEmpty()
