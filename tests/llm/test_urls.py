import random

import numpy as np
import pytest

from calltally.llm import queries
from calltally.llm.corpus import URL_RULES
from calltally.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    filter_urls,
    extract_host_links,
    compute_host_reputation,
    derive_seed_hosts,
)
from tests.llm.texts import assert_colliding_columns_preserved, with_colliding_columns
from tests.support import assert_rows_equal, create_df, collect_rows

# All hosts and pages below are synthetic.
PAGES_SCHEMA = "url string, html string"


def make_html_links(*hosts):
    return "".join(f'<a href="https://{host}/">x</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://a.example.net/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("HTTP://EXAMPLE.NET/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://example.net", "example.net", "", None, None),
        ("http://example.net?/en/", "example.net", "", None, None),
        ("http://example.net:80/en/", "example.net:80", "/en/", None, None),
        ("http://internet/", "internet", "/", None, None),
        ("x://É.Org/fr/a://b", "É.org", "/fr/a://b", "org/fr/", ALLOW),
        (
            "https://m.example.com/de/#top",
            "m.example.com",
            "/de/",
            "example.com/de/",
            BLOCK,
        ),
        ("https://example.com/de", "example.com", "/de", None, None),
        ("file:///net/", "", "/net/", None, None),
        ("example.net/en/", "", "", None, None),
        (None, "", "", None, None),
        (f"http://{'a.' * 200_000}net/", f"{'a.' * 200_000}net", "/", "net/", BLOCK),
    ]
    assert_rows_equal(
        apply_rules(
            create_df(spark, [case[:1] for case in cases], "url string"), URL_RULES
        ),
        cases,
    )


def test_block_rule_wins_ties_and_empty_rules_match_nothing(spark):
    urls_df = create_df(spark, [("http://a.test/",)], "url string")
    assert (
        apply_rules(urls_df, [Rule(ALLOW, "a.test"), Rule(BLOCK, "A.test")])
        .first()
        .verdict
        == BLOCK
    )
    assert apply_rules(urls_df, []).first().verdict is None


def test_host_links_are_counted_once_per_page(spark):
    html = (
        make_html_links("b.test", "B.TEST", "a.test")
        + "<A class=x HREF=//c.test>y</A><a href='/local'>z</a><img src='http://image.test/'>"
        + '<a href="http://paid.test" rel="nofollow">z</a><a data-href="http://data.test">z</a>'
        + f"<!-- {make_html_links('comment.test')} --><script>{make_html_links('script.test')}</script>"
    )
    pages = [
        ("http://a.test/1", html),
        ("http://a.test/2", "x" * 500_000 + make_html_links("b.test")),
    ]
    edge_case_pages = [(None, html), ("http://d.test/", None), ("http://d.test/", "")]
    assert_rows_equal(
        extract_host_links(create_df(spark, pages + edge_case_pages, PAGES_SCHEMA)),
        [("a.test", "b.test", 2), ("a.test", "c.test", 1)],
    )


def test_seed_hosts_use_spam_keywords_and_majority_page_verdict(spark):
    paths_by_host = {
        "a.example.net": "en en de",
        "b.example.net": "en de",
        "c.net": "en",
    }
    paths_by_host |= {"best-casino.org": "fr", "roads.org": "en"}
    urls = [
        (f"http://{host}/{path}/",)
        for host, paths in paths_by_host.items()
        for path in paths.split()
    ]
    expected = [("a.example.net", ALLOW), ("c.net", BLOCK), ("best-casino.org", BLOCK)]
    assert_rows_equal(
        derive_seed_hosts(create_df(spark, urls, "url string"), URL_RULES), expected
    )


def test_scores_match_exact_pagerank_on_graph_with_hub(spark, spread_out):
    rng, num_hosts = random.Random(0), 30
    edges = [
        (
            rng.choice([0, rng.randrange(num_hosts)]),
            rng.randrange(num_hosts),
            rng.randint(1, 3),
        )
        for _ in range(150)
    ]
    invalid_edges = [(None, "1", 1), ("1", None, 1), ("1", "2", None), ("1", "2", 0)]
    links_df = create_df(
        spark,
        [(str(a), str(b), n) for a, b, n in edges] + invalid_edges,
        "source string, target string, weight long",
    )
    seeds = [
        ("0", ALLOW),
        ("0", ALLOW),
        ("1", ALLOW),
        ("2", BLOCK),
        ("2", ALLOW),
        (None, BLOCK),
        ("3", None),
    ]
    reputation_df = compute_host_reputation(
        links_df,
        create_df(spark, seeds, "host string, verdict string"),
        damping=0.2,
        steps=6,
    )
    actual = {int(row.host): row for row in reputation_df.collect()}

    weights = np.zeros((num_hosts, num_hosts))
    for source, target, weight in edges:
        weights[source, target] += weight
    for score_col, matrix, seed_ids in (
        ("trust", weights, [0, 1]),
        ("distrust", weights.T, [2]),
    ):
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - 0.2 * transitions.T,
            np.isin(range(num_hosts), seed_ids).astype(float),
        )
        assert [
            actual[n][score_col] if n in actual else 0 for n in range(num_hosts)
        ] == pytest.approx(expected, abs=2e-5)
    assert [actual[n].verdict for n in range(3)] == [ALLOW, ALLOW, BLOCK]


def test_blocks_hosts_linking_to_spam_unless_trusted_or_allowed_by_rule(spark):
    cases = [
        ("http://casino.test/", make_html_links("victim.test"), BLOCK),
        ("http://victim.test/", "", ALLOW),
        ("http://farm.org/en/", make_html_links("casino.test"), BLOCK),
        ("http://farm.org/en/", make_html_links("casino.test"), BLOCK),
        ("http://farm.org/fr/", None, ALLOW),
        ("http://feeder.test/", make_html_links("farm.org"), BLOCK),
        ("http://library.org/fr/", make_html_links("news.test"), ALLOW),
        ("http://news.test/", make_html_links("casino.test"), ALLOW),
        ("http://unknown.test/", "<p>no links", ALLOW),
        (None, make_html_links("casino.test"), ALLOW),
    ]
    result_df = filter_urls(
        with_colliding_columns(
            create_df(spark, [case[:2] for case in cases], PAGES_SCHEMA)
        ),
        URL_RULES,
    )
    assert_rows_equal(
        result_df.select("url", "verdict"),
        [(url, verdict) for url, _, verdict in cases],
    )
    assert_colliding_columns_preserved(result_df, replaced=["host", "verdict"])


def test_empty_input_returns_no_verdicts(spark):
    assert filter_urls(create_df(spark, [], PAGES_SCHEMA), URL_RULES).isEmpty()


def test_sample_pages_use_matching_rule_or_fall_back_to_host_verdict(spark, medium_dir):
    rows = collect_rows(queries.url_verdicts(spark, medium_dir))
    verdict_by_host = {}
    assert len(rows) == spark.read.parquet(f"{medium_dir}/pages.parquet").count()
    for _, host, path, rule_name, verdict, *_ in rows:
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        if rule := max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        ):
            assert (rule_name, verdict) == (rule.host + rule.path, rule.verdict)
        else:
            assert (rule_name, verdict) == (
                None,
                verdict_by_host.setdefault(host, verdict),
            )
