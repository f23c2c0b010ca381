"""Tests for URL filtering rules and trust propagation. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from cardsignal.llm import link_graph, queries
from cardsignal.llm.link_graph import DISTRUST, TRUST, propagate_trust
from cardsignal.llm.queries import URL_RULES
from cardsignal.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    filter_urls,
    derive_seed_hosts,
)
from cardsignal.session import create_small_df
from tests.llm.samples import to_sorted_tuples, with_conflicting_columns


def make_pages(spark, rows):
    df = create_small_df(spark, rows, "page_id bigint, url string, html string")
    return with_conflicting_columns(
        df, names=("host", "path", "rule", "verdict", "trust", "source", "kind")
    )


def make_seeds(spark, rows):
    return create_small_df(spark, rows, "host string, kind string")


def make_links_html(*hosts):
    return "".join(
        f'<p><A class="x" HREF="https://{host}/page">more</a>' for host in hosts
    )


def reference_pagerank(hosts, links, seeds, damping):
    """Solve personalised PageRank directly and return trust and distrust scores by host."""
    transition = np.zeros((len(hosts), len(hosts)))
    for source, target in links:
        transition[hosts.index(source), hosts.index(target)] = source != target
    transition /= np.maximum(transition.sum(axis=1, keepdims=True), 1)
    visits = np.linalg.inv(np.eye(len(hosts)) - damping * transition)
    trusted, blocked = (np.isin(hosts, seeds[kind]) for kind in (TRUST, DISTRUST))
    scores = {TRUST: trusted @ visits, DISTRUST: visits @ blocked}
    return {
        kind: dict(zip(hosts, values, strict=True)) for kind, values in scores.items()
    }


def test_scores_match_personalised_pagerank(spark, monkeypatch):
    monkeypatch.setattr(link_graph, "LINKS_PER_LANE", 3)
    rng = random.Random(0)
    hosts = [str(i) for i in range(30)]
    links = [(rng.choice(hosts[:-5]), rng.choice(hosts)) for _ in range(70)]
    links += [(source, "0") for source in hosts[10:20]] * 2
    seeds = {TRUST: ["1", "2", "28"], DISTRUST: ["0", "7"]}
    result = propagate_trust(
        create_small_df(
            spark, [*links, (None, "1"), ("1", None)], "source string, target string"
        ),
        make_seeds(spark, [(host, kind) for kind in seeds for host in seeds[kind] * 2]),
        damping=0.3,
    ).collect()
    for kind, expected in reference_pagerank(hosts, links, seeds, 0.3).items():
        scores = dict.fromkeys(hosts, 0) | {row.host: row[kind] for row in result}
        assert scores == pytest.approx(expected, abs=1e-3)


def test_url_verdicts_query_matches_reference_on_linked_pages(spark, tmp_path):
    rng = random.Random(1)
    seeds = {TRUST: ["h0.org", "h1.org"], DISTRUST: ["casino.net"]}
    hosts = [*seeds[TRUST], *(f"h{i}.net" for i in range(60)), *seeds[DISTRUST]]
    targets = {host: rng.sample(hosts, 3) for host in hosts[:30]}
    targets |= {host: ["casino.net", rng.choice(hosts)] for host in hosts[30:36]}
    rows = [
        (n, f"http://{host}/", make_links_html(*targets.get(host, [])))
        for n, host in enumerate(hosts)
    ]
    make_pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")

    links = [
        (host, target) for host in targets for target in targets[host] if host != target
    ]
    scores = reference_pagerank(hosts, links, seeds, 0.85)
    verdicts = []
    for row in queries.url_verdicts(spark, str(tmp_path)).collect():
        trust = scores[TRUST][row.host]
        distrust = scores[DISTRUST][row.host]
        assert (row.trust, row.distrust) == pytest.approx((trust, distrust), abs=3e-3)
        rule = "org/" if row.host.endswith(".org") else None
        verdicts.append(BLOCK if not rule and distrust > max(0.05, trust) else ALLOW)
        assert (row.rule, row.verdict) == (rule, verdicts[-1])
    assert len(verdicts) == len(hosts) and 8 < verdicts.count(BLOCK) < 30


@pytest.mark.parametrize("size", [10, 10_000])
def test_blocks_link_farm_but_allows_hub_with_one_bad_link(spark, size):
    rows = [
        (n, f"http://farm{n}.test/", make_links_html("bad.test")) for n in range(size)
    ]
    rows += [
        (
            -1,
            "http://hub.test/",
            make_links_html("bad.test", *(f"{n}.test" for n in range(999))),
        )
    ]
    result = filter_urls(
        make_pages(spark, rows), [], make_seeds(spark, [("bad.test", DISTRUST)])
    )
    assert [row.host for row in result.filter(result.verdict == ALLOW).collect()] == [
        "hub.test"
    ]


def test_allows_distrust_within_random_link_baseline(spark):
    hosts = [f"{i}.test" for i in range(10)]
    rows = [
        (1, "http://b.test/", make_links_html(*hosts[3:])),
        (2, "http://a.test/", make_links_html(hosts[0])),
    ]
    result = filter_urls(
        make_pages(spark, rows),
        [],
        make_seeds(spark, [(h, DISTRUST) for h in hosts[:5]]),
    )
    assert [row.verdict for row in sorted(result.collect())] == [ALLOW, BLOCK]


def test_iteration_does_not_shuffle_edges(spark, monkeypatch, capsys):
    original_propagate = link_graph._passed_on

    def propagate_and_explain(*args):
        result = original_propagate(*args)
        result.explain()
        return result

    monkeypatch.setattr(link_graph, "_passed_on", propagate_and_explain)
    links = create_small_df(
        spark, [("a", "b"), ("b", "c")], "source string, target string"
    )
    propagate_trust(links, make_seeds(spark, [("a", TRUST)]))
    last_plan = capsys.readouterr().out.split("== Physical Plan ==")[-1]
    assert last_plan.split("InMemoryRelation")[0].count("Exchange") == 1


def test_distrust_depends_on_outbound_links(spark):
    html = {
        "bad.test": make_links_html("victim.test"),
        "feeder.test": make_links_html("BAD.test") * 5000,
        "outer.test": "<a href=//feeder.test>",
        "victim.test": None,
        "good.test": make_links_html("news.test"),
        "news.test": make_links_html("bad.test"),
        "stranger.test": '<a href="/bad.test">',
        "both.test": "",
        "ruled.org": make_links_html("bad.test"),
    }
    rows = [
        (page_id, f"http://{host}/", text)
        for page_id, (host, text) in enumerate(html.items())
    ]
    seeds = [
        ("bad.test", DISTRUST),
        ("good.test", TRUST),
        ("both.test", TRUST),
        (None, TRUST),
    ]
    result = filter_urls(
        make_pages(spark, rows), URL_RULES, make_seeds(spark, seeds)
    ).collect()
    assert len(result) == len(rows)
    blocked = {row.host for row in result if row.verdict == BLOCK}
    assert blocked == {"bad.test", "feeder.test", "outer.test"}


def test_rule_matching_handles_edge_case_urls(spark):
    long_path = "/de/" + "x" * 200_000
    expected = {
        "http://WWW.Example.ORG/es/x?q=/": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12#a": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "a://É.com/fr/\n://b.org/": ("É.com", "/fr/\n://b.org/", "com/fr/", ALLOW),
        f"://com{long_path}": ("com", long_path, "com/de/", BLOCK),
        "http://tie.net/": ("tie.net", "/", None, ALLOW),
        **dict.fromkeys(["example.org/es/", "", None], ("", "", None, ALLOW)),
    }
    rows = [
        (None if url is None else 1, url, make_links_html("x.net")) for url in expected
    ] * 2
    seeds = make_seeds(spark, [("", DISTRUST), ("x.net", DISTRUST), ("x.net", TRUST)])
    result = filter_urls(
        make_pages(spark, rows), URL_RULES, seeds, damping=0.0
    ).collect()
    assert to_sorted_tuples(row[1:5] for row in result) == to_sorted_tuples(
        [*expected.values()] * 2
    )


def test_tie_breaking_for_rules_and_scores(spark):
    pages = make_pages(
        spark, [(1, "http://a.net/xy", None), (2, "http://b.com/", None)]
    )
    rules = [Rule(BLOCK, "net", "/xy"), Rule(ALLOW, "a.net", "/")]
    assert apply_rules(pages, rules).filter("page_id = 1").first().verdict == BLOCK
    tied_seeds = make_seeds(spark, [("b.com", TRUST), ("b.com", DISTRUST)])
    assert filter_urls(pages, [], tied_seeds).filter("page_id = 2").first()[3:] == (
        None,
        ALLOW,
        1.0,
        1.0,
    )


def test_derives_seeds_from_hostnames_and_majority_verdict(spark):
    urls = ["a.org/", "b.com/de/1", "b.com/de/2", "b.com/fr/", "c.com/de/", "c.com/en/"]
    urls += ["best-casino.org/", "alphabets.net/"]
    seeds = derive_seed_hosts(
        make_pages(spark, [(1, f"http://{url}", "") for url in urls]), URL_RULES
    )
    assert dict(seeds.collect()) == {
        "a.org": TRUST,
        "b.com": DISTRUST,
        "best-casino.org": DISTRUST,
    }


def test_empty_input_returns_no_rows(spark):
    pages = make_pages(spark, [])
    assert filter_urls(pages, URL_RULES, derive_seed_hosts(pages, URL_RULES)).isEmpty()
