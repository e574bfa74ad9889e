"""Tests for URL filtering. All URLs and pages are synthetic."""

import re

from tallyloom.llm.jobs import URL_RULES, url_verdicts
from tallyloom.llm.url_filter import extract_alias_links, apply_url_rules
from tallyloom.session import create_small_df
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, load

RULES_SCHEMA = "action string, host string, path string"
LINKS_SCHEMA = "src string, dst string"


def reference_url_verdict(url):
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (h + p, a)
        for a, h, p in URL_RULES
        if f".{host.lower()}".endswith(f".{h}") and path.startswith(p)
    ]
    return (
        host.lower(),
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_rules_handle_edge_case_urls(spark):
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (
            "http://A.Example.ORG/es/x?y#z",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://A.Example.ORG/es/x?y#z",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=http://x.com/de/", "example.org", "", None, "allow"),
        (
            "x://É.com/de/" + "a" * 50_000,
            "É.com",
            "/de/" + "a" * 50_000,
            "com/de/",
            "block",
        ),
        ("http://tie.test/a", "tie.test", "/a", "tie.test", "allow"),
    ]
    edge_case_rules = [
        ("block", "TIE.test", None),
        ("allow", "tie.test", ""),
        (None, "org", "/e"),
        ("block", None, ""),
    ]
    pages_df = add_conflicting_columns(
        documents(spark, [row[:1] for row in expected], "url string"), "host", "verdict"
    )
    result_df = apply_url_rules(
        pages_df,
        create_small_df(spark, [*URL_RULES, *edge_case_rules], RULES_SCHEMA),
        create_small_df(spark, [], LINKS_SCHEMA),
    )
    assert_rows_equal(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert_conflicting_columns_preserved(result_df, result_df.collect())


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, no_broadcast):
    alias_chain = [f"http://short.test/{i}" for i in range(40)]
    blocked_url = "http://x.com/de/1"
    allowed_url = "http://x.com/fr/1"
    links = [
        *zip(alias_chain, alias_chain[1:]),
        (blocked_url, alias_chain[-1]),
        (allowed_url, alias_chain[3]),
        (alias_chain[9], alias_chain[2]),
        (None, blocked_url),
        (blocked_url, blocked_url),
    ]
    links += [
        ("http://other.test/", "http://other.test/home"),
        ("http://other.test/", None),
    ]
    pages_df = documents(
        spark,
        list(zip([*alias_chain, allowed_url, "http://other.test/", None])),
        "url string",
    )
    result_df = apply_url_rules(
        pages_df,
        create_small_df(spark, URL_RULES, RULES_SCHEMA),
        create_small_df(spark, links, LINKS_SCHEMA),
    )
    expected = [(url, "block", blocked_url, 41) for url in alias_chain]
    expected += [
        (allowed_url, "allow", None, 41),
        ("http://other.test/", "allow", None, 1),
        (None, "allow", None, 0),
    ]
    assert_rows_equal(
        result_df.select("url", "verdict", "blocked_alias", "n_aliases"), expected
    )


def test_extracts_links_from_canonical_tags_meta_refresh_and_tracking_parameters(spark):
    page_url = "https://a.test/x/y/z.html"
    targets_by_html = {
        '<LINK href="http://b.test/?p=1&amp;q=2" rel="canonical">': "http://b.test/?p=1&q=2",
        "<link rel=stylesheet href=s.css><link rel=canonical href=/top>": "https://a.test/top",
        "<link rel='canonical' href='//c.test/'/>": "https://c.test/",
        '<meta http-equiv="Refresh" content="0; URL=\'./next#part\'">': "https://a.test/x/y/next",
        '<meta content="5;url=../up" http-equiv=refresh>': "https://a.test/x/up",
        '<link rel="canonical" href="../../../far">': "https://a.test/far",
    }
    ignored_html = [
        '<!-- <link rel="canonical" href="/no"> -->',
        '<link rel="canonical" href="z.html">',
        "",
        None,
    ]
    rows = [(page_url, html) for html in [*targets_by_html, *ignored_html]] + [
        (None, next(iter(targets_by_html)))
    ]
    rows += [("http://d.test/?utm_source=x&page=2&gclid=1#top", None)]
    expected = [
        *((page_url, target) for target in targets_by_html.values()),
        (rows[-1][0], "http://d.test/?page=2"),
    ]
    assert_rows_equal(
        extract_alias_links(documents(spark, rows, "url string, html string")), expected
    )


def test_job_matches_reference_verdicts(spark, sample_dir):
    pages_pdf = load(sample_dir, "pages")
    expected = [
        (page_id, *reference_url_verdict(url))
        for page_id, url in zip(pages_pdf.page_id, pages_pdf.url)
    ]
    assert_rows_equal(
        url_verdicts(spark, sample_dir).select(
            "page_id", "host", "path", "rule", "verdict"
        ),
        expected,
    )
