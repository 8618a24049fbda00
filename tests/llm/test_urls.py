"""Tests for URL rules against a Python reference, and for trust propagation against a direct linear solve.

All hosts are fictional.
"""

import random
import re
from functools import partial

import numpy as np
import pytest

from reelwright.llm import queries
from reelwright.llm.link_graph import propagate_trust
from reelwright.llm.urls import build_host_edges, classify_urls, build_rule_table
from reelwright.session import override_settings
from tests.llm.support import PAGES, read_stored_rows, with_colliding_columns
from tests.support import make_df, rows, shuffled_rows


def match_url_rules(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(rule), rule, verdict)
        for verdict, rule in queries.URL_RULES
        if f".{host}".endswith("." + rule[: rule.index("/")])
        and path.startswith(rule[rule.index("/") :])
    ]
    return host, path, *max(matching_rules, default=(0, None, None))[1:]


def expected_verdict_row(row):
    page_id, host, path, rule, verdict, *_ = row
    assert verdict in ("allow", "block")
    return page_id, host, path, rule, verdict if rule else None


def test_query_applies_url_rules(spark, corpus):
    actual = rows(queries.url_verdicts(spark, corpus))
    assert list(map(expected_verdict_row, actual)) == sorted(
        (p["page_id"], *match_url_rules(p["url"]))
        for p in read_stored_rows(corpus, "pages")
    )


def test_query_blocks_by_links_not_by_host_keywords_or_shared_domain(spark, tmp_path):
    links = {
        "banned.net": None,
        "casino.co.uk": "banned.net",
        "ads.paper.com": "casino.co.uk",
    }
    benign_hosts = dict.fromkeys(["paper.com", "library.co.uk", "adult-education.edu"])
    pages = [
        (0, f"http://{host}/", dst and f"<a href=//{dst}>")
        for host, dst in (links | benign_hosts).items()
    ]
    make_df(spark, PAGES, pages).write.parquet(f"{tmp_path}/pages.parquet")
    verdicts = dict(
        rows(queries.url_verdicts(spark, str(tmp_path)).select("host", "verdict"))
    )
    assert verdicts == dict.fromkeys(links, "block") | dict.fromkeys(
        benign_hosts, "allow"
    )


def test_extra_iterations_do_not_reshuffle_edges(spark):
    edges = spark.range(10_000).selectExpr(
        "id DIV 100 AS src", "id % 100 AS dst", "1D AS weight"
    )
    seeds = make_df(spark, "host bigint, trusted boolean", [(0, True)])
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        short_run_rows, long_run_rows = (
            shuffled_rows(spark, partial(propagate_trust, edges, seeds, 0.5, tol))
            for tol in (0.6, 0.1)
        )
    assert 0 < long_run_rows - short_run_rows < 10_000


def test_trust_scores_match_direct_linear_solve(spark):
    rng = random.Random(4)
    links = {(rng.randrange(30), rng.randrange(30)) for _ in range(60)} | {
        (n, 0) for n in range(20)
    }
    edges = make_df(
        spark,
        "src bigint, dst bigint, weight double",
        [(a, b, 0.5 + a % 2) for a, b in links],
    )
    seeds = make_df(
        spark,
        "host bigint, trusted boolean",
        [(1, True), (2, True), (0, False), (None, True)],
    )
    weights = np.zeros((30, 30))
    for src, dst, weight in rows(edges):
        weights[src, dst] = weight

    def solve(adjacency, seed_hosts):
        transitions = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(30) - 0.4 * transitions.T, np.isin(np.arange(30), seed_hosts)
        )

    actual = np.zeros((30, 2))
    for host, *scores in rows(
        propagate_trust(edges, seeds, damping=0.4, tolerance=1e-5)
    ):
        actual[host] = scores
    assert actual == pytest.approx(
        np.column_stack([solve(weights, [1, 2]), solve(weights.T, [0])]), abs=1e-4
    )


def test_blocks_hosts_linking_to_distrusted_hosts_unless_trust_is_higher(spark):
    links = {
        "library": ["reviewer"],
        "banned": ["victim"],
        "big-casino": [],
        "farm": ["banned"],
        "feeder": ["farm"],
        "reviewer": ["big-casino", "victim"],
        "tout": ["big-casino"],
        "victim": [],
    }
    pages = [
        (
            n,
            f"https://{host}.test/",
            "".join(f"<A class=x HREF='//{dst.upper()}.test/a'>" for dst in targets),
        )
        for n, (host, targets) in enumerate(links.items())
    ]
    rules = build_rule_table(
        spark, [("allow", "library.test/"), ("block", "banned.test/")]
    )
    seeds = make_df(spark, "host string, trusted boolean", [("big-casino.test", False)])
    blocked = (
        classify_urls(make_df(spark, PAGES, pages), rules, seeds)
        .filter("verdict = 'block'")
        .select("host")
    )
    assert rows(blocked) == [
        (f"{host}.test",) for host in ("banned", "big-casino", "farm", "feeder", "tout")
    ]


def test_distrust_propagates_through_large_link_farm_to_hub(spark):
    farm_urls = [f"http://farm{n}/" for n in range(2_000)]
    pages = [(n, url, "<a href=//casino>") for n, url in enumerate(farm_urls)]
    pages += [
        (-1, "http://casino/", ""),
        (-2, "http://hub/", "".join(f"<a href={url}>" for url in farm_urls)),
    ]
    hub = classify_urls(
        make_df(spark, PAGES, pages), build_rule_table(spark, [("block", "casino/")])
    ).filter("host = 'hub'")
    assert rows(hub.select("verdict", "distrust")) == [
        ("block", pytest.approx(0.85**2))
    ]


def test_host_edges_include_only_external_links(spark):
    html = (
        '<a href="/x"><a href="http://a.site.test/"><a data-href="//no.test"><a href=https://b.test>'
        * 2
    )
    actual = rows(
        build_host_edges(
            make_df(spark, PAGES, [(1, "http://a.site.test", html), (2, None, html)])
        )
    )
    assert actual == [("a.site.test", "b.test", 1)]


def test_edge_cases(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "x://NET/",
        "http://example.net",
        "http://EXAMPLE.net/en/?a#b",
    ]
    urls += [
        "http://badexample.net/en/1",
        "http://example.net/EN/",
        "http://example.net:80/en/",
        "a://Ä.org/fr/\n",
    ]
    urls += [
        "http://example.com?u=http://example.com/de/",
        "http://" + "a." * 50_000 + "org/fr/",
    ]
    pages = [
        *((n, url, None) for n, url in enumerate(urls)),
        (4, urls[4], "<a " * 50_000),
        (None, urls[6], ""),
    ]
    pages_df = with_colliding_columns(make_df(spark, PAGES, pages))
    rules = build_rule_table(spark, queries.URL_RULES)
    actual = list(map(expected_verdict_row, rows(classify_urls(pages_df, rules))))
    assert sorted(actual, key=str) == sorted(
        ((n, *match_url_rules(url)) for n, url, _ in pages), key=str
    )
    assert classify_urls(pages_df.limit(0), build_rule_table(spark, [])).count() == 0


def test_block_takes_precedence_among_equal_length_rules(spark):
    rules = build_rule_table(
        spark, [("allow", "a.test/"), ("block", "test/ab"), ("allow", "a.test/")]
    )
    actual = classify_urls(make_df(spark, PAGES, [(1, "http://a.test/abc", "")]), rules)
    assert rows(actual.select("rule", "verdict")) == [("test/ab", "block")]
