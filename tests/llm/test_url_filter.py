"""Tests for URL rules, alias resolution and block propagation. All URLs and pages are synthetic."""

from __future__ import annotations

from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col

from tagpulse.llm.url_filter import UrlRule, apply_rules, classify_pages
from tagpulse.llm.urls import resolve
from tests.llm.corpora import has_no_python_operators, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
RULES = [
    UrlRule("block", "bad.test"),
    UrlRule("allow", "bad.test", "/help/"),
    UrlRule("allow", "good.test", "/"),
]


def make_canonical_link_html(target: str) -> str:
    return f'<head><LINK href="{target}" rel=canonical></head>'


def test_longest_matching_rule_takes_precedence_and_ties_prefer_allow(spark):
    rules = [
        *RULES,
        UrlRule("block", "test", "/x"),
        UrlRule("block", "tie.test"),
        UrlRule("allow", "tie.test"),
    ]
    expected = {
        "http://WWW.Bad.test/Help/?a#b": (
            "www.bad.test",
            "/Help/",
            "bad.test",
            "block",
        ),
        "http://bad.test/help/1": ("bad.test", "/help/1", "bad.test/help/", "allow"),
        "http://notbad.test/xy": ("notbad.test", "/xy", "test/x", "block"),
        "http://good.test?u=http://bad.test/": ("good.test", "", None, None),
        "x://tie.test#/": ("tie.test", "", "tie.test", "allow"),
        "http://É.test:80/x": ("É.test:80", "/x", None, None),
        "bad.test/": ("", "", None, None),
        None: ("", "", None, None),
    }
    classified_df = apply_rules(
        create_df(spark, "url STRING", [(url,) for url in expected]), rules
    )
    assert {
        url: tuple(rest) for url, *rest in collect_sorted_rows(classified_df)
    } == expected
    with pytest.raises(ValueError):
        apply_rules(classified_df, [UrlRule("ignore", "test")])


def test_url_resolution_matches_urljoin(spark):
    bases = ["https://a.test/b/c/d?q", "http://a.test"]
    hrefs = [
        "g",
        "./g/",
        "/g?y",
        "//b.test/g",
        "?y",
        "../g#s",
        "../../../g",
        "..",
        "g/./h/../i",
        "http://c.test/",
    ]
    pairs = [
        (base, href) for base in bases for href in [*hrefs, "", "#s", "mailto:x@a.test"]
    ]
    resolved_df = create_df(spark, "base STRING, ref STRING", pairs).select(
        "*", resolve(col("base"), col("ref"))
    )
    for base, href, resolved in collect_sorted_rows(resolved_df):
        assert resolved == (urljoin(base, href) if href in hrefs else None)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, as_if_large):
    cases = [
        ("http://bad.test/a", "", "block"),
        (
            "http://one.test/",
            make_canonical_link_html("https://BAD.test:443/a?utm_source=x#top"),
            "block",
        ),
        (
            "http://two.test/d/p",
            "<meta http-equiv='Refresh' content='0; URL=//one.test'>",
            "block",
        ),
        (
            "http://two.test/d/q",
            "<p>filler</p>" * 50_000 + make_canonical_link_html("p"),
            "block",
        ),
        ("https://two.test/d/q#part", None, "block"),
        ("http://good.test/", make_canonical_link_html("http://bad.test/a"), "allow"),
        ("http://bad.test/b", make_canonical_link_html("http://mirror.test/"), "block"),
        ("http://mirror.test/", "", "block"),
        (
            "http://three.test/",
            make_canonical_link_html("http://bad.test/never-fetched"),
            "block",
        ),
        ("http://short.test/1", "", "block"),
        ("http://short.test/2", "", "allow"),
        (
            "http://four.test/",
            f"<!-- {make_canonical_link_html('http://bad.test/a')} -->",
            "allow",
        ),
        ("http://loop.test/1", make_canonical_link_html("2"), "allow"),
        ("http://loop.test/2", make_canonical_link_html("1"), "allow"),
        ("no host", make_canonical_link_html("http://bad.test/a"), "allow"),
        *[(None, make_canonical_link_html("http://bad.test/a"), "allow")] * 6,
        *[
            (
                f"http://farm.test/{i}",
                make_canonical_link_html("http://one.test/"),
                "block",
            )
            for i in range(8)
        ],
    ]
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    pages = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, [*rows, rows[1], (None, *rows[1][1:])])
    )
    redirects = [
        ("http://short.test/1", "http://hop.test/"),
        ("http://hop.test/", "http://bad.test/z"),
        (None, None),
    ]
    classified_df = classify_pages(
        pages, RULES, create_df(spark, "url STRING, target STRING", redirects)
    )
    actual = collect_sorted_rows(classified_df, "page_id", "verdict", "blocked_alias")
    expected = sorted(
        [(1, "block"), *((page_id, case[2]) for page_id, case in enumerate(cases))]
    )
    assert [row[:2] for row in actual] == [*expected, (None, "block")]
    assert (2, "block", "http://bad.test/a") in actual
    assert has_no_python_operators(classified_df)


def test_handles_no_pages_or_no_rules(spark):
    assert (
        collect_sorted_rows(classify_pages(create_df(spark, PAGES_SCHEMA, []), RULES))
        == []
    )
    assert collect_sorted_rows(
        classify_pages(
            create_df(spark, PAGES_SCHEMA, [(1, "http://bad.test/", "")]), []
        ),
        "verdict",
    ) == [("allow",)]
