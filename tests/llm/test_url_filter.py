import random
import re
from collections import Counter

import numpy as np
import pytest

from mergewright.llm import url_filter
from mergewright.llm.jobs import URL_RULES
from mergewright.llm.url_filter import (
    ALLOW,
    BLOCK,
    LinkGraph,
    UrlRule,
    filter_urls,
    extract_host_links,
    compute_host_reputation,
)
from mergewright.sources.literals import create_small_dataframe
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_multiset,
    with_conflicting_columns,
)
from tests.support import assert_rows, physical_plan


def pages(spark, rows):
    return create_small_dataframe(
        spark,
        [(page_id, *row) for page_id, row in enumerate(rows)],
        "page_id long, url string, html string",
    )


def make_page_with_links(host: str, *targets: str) -> tuple[str, str]:
    return f"https://{host}/", "".join(
        f'<a href="https://{target}/x">x</a>' for target in targets
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/1?q=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "ftp://net/": ("net", "/", "net/", BLOCK),
        "http://b.example.com/de/x#http://org/fr/": (
            "b.example.com",
            "/de/x",
            "example.com/de/",
            BLOCK,
        ),
        "x y://É.org/fr/a\nb": ("É.org", "/fr/a\nb", "org/fr/", ALLOW),
        "http://bare.net?/": ("bare.net", "", None, ALLOW),
        "http://me@c.net:80/": ("me@c.net:80", "/", None, ALLOW),
        "example.net/en/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    result = filter_urls(pages(spark, [(url, None) for url in expected]), URL_RULES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in result.collect()
    } == expected
    assert not re.search("Python|Pandas|Arrow", physical_plan(result))


def test_extracts_only_followable_external_links(spark):
    html = """<A class=x HREF = 'HTTP://B.test?q'> <a href=//c.test/> <a href="/local">
        <a href="http://a.test/self">
        <a rel="external nofollow" href="http://d.test"> <!-- <a href="http://e.test"> -->
        <a href="mailto:x@f.test">
        <script>"<a href='http://g.test'>"</script>
        <a data-href="http://h.test"> <abbr href="http://i.test">"""
    long_html = "<a " * 300_000 + '<a href="http://z.test">'
    links_df = extract_host_links(
        pages(
            spark,
            [("http://a.test/", html)] * 2
            + [("http://a.test/", long_html), (None, html)],
        )
    )
    assert_rows(
        links_df, [("a.test", "b.test"), ("a.test", "c.test"), ("a.test", "z.test")]
    )


def test_scores_match_exact_pagerank_on_skewed_graph(spark, at_scale):
    rng = random.Random(0)
    num_hosts = 40
    damping = 0.3
    edges = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(70)} | {
        (host, 0) for host in range(1, num_hosts)
    }
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[*zip(*edges)] = 1

    def solve_pagerank(matrix: np.ndarray, seeds: list[int]) -> np.ndarray:
        transitions = matrix / matrix.sum(axis=1, keepdims=True).clip(1)
        return np.linalg.solve(
            np.eye(num_hosts) - damping * transitions.T,
            np.isin(np.arange(num_hosts), seeds),
        )

    links_df = create_small_dataframe(
        spark, [map(str, edge) for edge in edges], "source string, target string"
    )
    seeds_df = create_small_dataframe(
        spark,
        [("1", ALLOW), ("2", ALLOW), ("0", BLOCK), ("0", BLOCK)],
        "host string, verdict string",
    )
    actual = np.zeros((num_hosts, 2))
    reputation_df = compute_host_reputation(
        links_df, seeds_df, damping=damping, tolerance=1e-4, list_size=4
    )
    for host, *scores in reputation_df.collect():
        actual[int(host)] = scores
    assert actual.T == pytest.approx(
        np.array([solve_pagerank(adjacency, [1, 2]), solve_pagerank(adjacency.T, [0])]),
        abs=1e-4,
    )


def test_propagation_splits_hubs_and_does_not_shuffle_adjacency_lists(spark, at_scale):
    links_df = spark.range(3000).selectExpr("'hub' AS source", "string(id) AS target")
    graph = LinkGraph.build(links_df, list_size=100)
    assert graph.lists.selectExpr("max(size(neighbours))").first()[0] < 150
    schema = "verdict string, host string, degree long, mass double"
    propagated_df = graph.hand_on(
        create_small_dataframe(spark, [(ALLOW, "hub", 3000, 6000.0)], schema),
        damping=0.5,
    )
    # One shuffle joins the frontier to the adjacency lists, and one sums the contributions.
    assert (
        propagated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 2
    )
    assert_rows(propagated_df, [(ALLOW, str(host), 0, 1.0) for host in range(3000)])


def test_blocks_hosts_linking_to_blocked_hosts_unless_trusted(spark):
    page_rows = [
        make_page_with_links("spam.test", "victim.test"),
        make_page_with_links("farm.test", "spam.test"),
        make_page_with_links("feeder.test", "farm.test"),
        make_page_with_links("library.test", "reporter.test"),
        make_page_with_links("reporter.test", "spam.test"),
        make_page_with_links("fan.test", "listed.test"),
        make_page_with_links("victim.test"),
    ]
    rules = [UrlRule(BLOCK, "spam.test"), UrlRule(ALLOW, "library.test")]
    blocklist_df = create_small_dataframe(
        spark, [("Listed.test", BLOCK)], "host string, verdict string"
    )
    blocked_df = filter_urls(pages(spark, page_rows), rules, blocklist_df).where(
        "verdict = 'block'"
    )
    assert {row.host for row in blocked_df.collect()} == {
        "spam.test",
        "farm.test",
        "feeder.test",
        "fan.test",
    }


def test_isolated_seeds_do_not_affect_verdicts_or_scores(spark):
    chains = [
        make_page_with_links("feeder.test", "farm.test"),
        make_page_with_links("farm.test", "spam.bad.test"),
        make_page_with_links("spam.bad.test"),
        make_page_with_links("library.good.test", "editor.test"),
        make_page_with_links("editor.test", "reporter.test"),
        make_page_with_links("reporter.test"),
    ]
    isolated_pages = [
        make_page_with_links(f"{i}.{kind}.test")
        for i in range(3000)
        for kind in ("bad", "good")
    ]
    rules = [UrlRule(BLOCK, "bad.test"), UrlRule(ALLOW, "good.test")]

    def score_hosts(page_rows):
        rows = (
            filter_urls(pages(spark, page_rows), rules)
            .where(f"page_id < {len(chains)}")
            .collect()
        )
        return {row.host: (row.verdict, row.trust, row.distrust) for row in rows}

    baseline = score_hosts(chains)
    assert baseline["feeder.test"] == (BLOCK, 0, pytest.approx(0.85**2))
    assert baseline["reporter.test"] == (ALLOW, pytest.approx(0.85**2), 0)
    assert score_hosts(chains + isolated_pages) == baseline


def test_total_score_error_on_cycles_is_within_tolerance(spark):
    links_df = spark.range(200).selectExpr(
        "string(id) AS source", "string(id ^ 1) AS target"
    )
    seeds_df = links_df.selectExpr("source AS host", f"'{BLOCK}' AS verdict")
    scores = compute_host_reputation(
        links_df, seeds_df, damping=0.6, tolerance=0.1
    ).collect()
    assert sum(row.distrust for row in scores) == pytest.approx(
        200 / (1 - 0.6), abs=0.1
    )


def test_scores_are_aggregated_periodically_into_single_table(spark, monkeypatch):
    original_union_all = url_filter.union_all
    union_sizes = []
    monkeypatch.setattr(url_filter, "_WAVES_PER_TOTAL", 2)
    monkeypatch.setattr(
        url_filter,
        "union_all",
        lambda dfs: union_sizes.append(len(dfs)) or original_union_all(dfs),
    )
    links_df = create_small_dataframe(
        spark, [("a", "b"), ("b", "a")], "source string, target string"
    )
    seeds_df = create_small_dataframe(
        spark, [("a", ALLOW)], "host string, verdict string"
    )
    scores_df = compute_host_reputation(links_df, seeds_df, damping=0.5, tolerance=0.01)
    assert (
        union_sizes == [3, 3, 3, 2]
        and physical_plan(scores_df, "simple").count("Scan") == 1
    )
    assert_rows(scores_df, [("a", 85 / 64, 0.0), ("b", 85 / 128, 0.0)])


def test_low_distrust_threshold_blocks_distant_hosts(spark):
    chain = [
        make_page_with_links("0.test"),
        *(
            make_page_with_links(f"{hop}.test", f"{hop - 1}.test")
            for hop in range(1, 8)
        ),
    ]
    result = filter_urls(
        pages(spark, chain), [UrlRule(BLOCK, "0.test")], min_distrust=5e-6, damping=0.1
    )
    assert_rows(
        result.where("verdict = 'block'").select("host"),
        [(f"{hop}.test",) for hop in range(6)],
    )


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    pages_df = create_small_dataframe(
        spark,
        [(None, "http://a.net/", "")] * 2,
        "page_id long, url string, html string",
    )
    result = filter_urls(
        with_conflicting_columns(pages_df, "host", "rule", "ruling", "trust"), URL_RULES
    )
    assert_extra_columns_preserved(result)
    assert collect_multiset(result, "host", "verdict", "distrust") == Counter(
        {("a.net", BLOCK, 1.0): 2}
    )
    assert filter_urls(pages(spark, []), []).collect() == []
