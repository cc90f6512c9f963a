"""Tests for URL filtering. All hosts and pages are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    get_executed_plan,
    create_df,
    collect_rows,
    collect_sorted_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.url_filter import (
    Rule,
    apply_rules,
    filter_urls,
    extract_host_links,
    propagate_trust,
)


def _create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


def _make_html_links(*hosts):
    return "".join(
        f'<p><a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def test_longest_matching_rule_applies_and_malformed_urls_are_allowed(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.NET/en/A?b/c",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/#x", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://bare.net?q=/", "bare.net", "", None, "allow"),
        ("x://É.org/fr/\n://y", "É.org", "/fr/\n://y", "org/fr/", "allow"),
        ("http://a.example.com/de", "a.example.com", "/de", None, "allow"),
        (
            "http://b.example.com/de/",
            "b.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
    ]
    rows = [(page_id, case[0]) for page_id, case in enumerate(cases)]
    verdicts_df = filter_urls(
        _create_pages_df(spark, [(None, None), *rows, rows[-1]]), queries.URL_RULES
    ).drop("trust", "distrust")
    expected = [(page_id, *case[1:]) for page_id, case in enumerate(cases)]
    assert collect_sorted_rows(verdicts_df) == [
        (None, *cases[0][1:]),
        *expected,
        expected[-1],
    ]


def test_block_rule_takes_precedence_on_tie(spark):
    verdicts_df = apply_rules(
        _create_pages_df(spark, [(1, "http://a.test/")]),
        [Rule("allow", "test"), Rule("block", "test")],
    )
    assert collect_sorted_rows(verdicts_df, "verdict") == [("block",)]


def test_extracts_only_external_anchor_links_without_nofollow(spark):
    html = "<a href=/home> <A\nHREF = //B.test> <a href='http://a.test/'> <a rel=nofollow href=//c.test>"
    html += (
        '<area href="//d.test"> <a data-href="//e.test">'
        + "<a " * 50_000
        + _make_html_links("b.test", "last.test")
    )
    pages_df = _create_pages_df(
        spark,
        [(1, "http://a.test/", html), (2, "http://a.test/2", html), (3, None, html)],
    )
    assert collect_sorted_rows(extract_host_links(pages_df)) == [
        ("a.test", "b.test"),
        ("a.test", "last.test"),
    ]


def test_distrust_propagates_to_linking_hosts_unless_outweighed_by_trust(spark):
    links = {
        "bad.test": ["victim.test"],
        "farm.test": ["bad.test"],
        "feeder.test": ["farm.test"],
        "good.test": ["news.test"],
        "news.test": ["bad.test"],
        "fan.test": ["listed.test"],
    }
    pages_df = _create_pages_df(
        spark,
        [
            (1, f"http://{host}/", _make_html_links(*targets))
            for host, targets in links.items()
        ],
    )
    seeds_df = create_df(
        spark, "host string, signal string", [("listed.test", "distrust")]
    )
    verdicts_df = filter_urls(
        pages_df, [Rule("block", "bad.test"), Rule("allow", "good.test")], seeds_df
    )
    blocked_hosts = [
        host
        for (host,) in collect_sorted_rows(
            verdicts_df.where("verdict = 'block'"), "host"
        )
    ]
    assert blocked_hosts == ["bad.test", "fan.test", "farm.test", "feeder.test"]


def test_scores_match_exact_pagerank_solution(spark):
    rng = random.Random(3)
    hosts = range(30)
    damping = 0.3
    links = {tuple(rng.sample(hosts, 2)) for _ in range(70)}
    seeds_df = create_df(
        spark,
        "host int, signal string",
        [(0, "trust"), (1, "trust"), (1, "trust"), (2, "distrust")],
    )
    actual = np.zeros((len(hosts), 2))
    for host, *scores in collect_rows(
        propagate_trust(
            create_df(spark, "source int, target int", links), seeds_df, damping
        )
    ):
        actual[host] = scores

    adjacency = np.array(
        [[(source, target) in links for target in hosts] for source in hosts], float
    )
    for column, (link_matrix, seed_hosts) in enumerate(
        [(adjacency, [0, 1]), (adjacency.T, [2])]
    ):
        transition_matrix = link_matrix / np.maximum(
            link_matrix.sum(axis=1, keepdims=True), 1
        )
        expected = np.linalg.solve(
            np.eye(len(hosts)) - damping * transition_matrix.T,
            np.isin(hosts, seed_hosts),
        )
        assert actual[:, column] == pytest.approx(expected, abs=2e-3)


def test_url_verdicts_cover_sample_without_python_udfs(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian", get_executed_plan(verdicts_df)
    )
    pages_df = queries.read_table(spark, sample_dir, "pages")
    assert (
        verdicts_df.where("verdict IN ('allow', 'block')").count() == pages_df.count()
    )


def test_empty_pages_and_rules_return_no_rows(spark):
    assert filter_urls(_create_pages_df(spark, []), []).collect() == []
