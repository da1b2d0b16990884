"""Tests for URL rules and aliases. All URLs and pages are synthetic."""

import re
from urllib.parse import urljoin

from pyspark.sql.functions import col

from tabloom.llm import jobs
from tabloom.llm.urls.links import extract_page_links
from tabloom.llm.urls.parts import resolve_url
from tabloom.llm.urls.verdicts import RULE_SCHEMA, apply_url_rules
from tests.llm.plain import read_sample_rows
from tests.support import assert_rows_equal, get_final_plan

LINKS_SCHEMA = "source string, target string"


def reference_rule_match(url: str | None, rules: list[tuple]) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), rule[2] == "allow"),
        default=None,
    )
    return (
        host,
        path,
        best_rule and best_rule[0] + best_rule[1],
        best_rule[2] if best_rule else "allow",
    )


def test_longest_matching_rule_applies_to_edge_case_urls(table):
    rules = [*jobs.URL_RULES, ("tie.test", "/", "block"), ("tie.test", "/", "allow")]
    invalid_rules = [(None, "/", "block"), ("org", "/", "maybe"), ("org", "/", None)]
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "x://net/",
        "HTTP://A.Example.NET/en/x",
        "http://a.example.net/EN/",
    ]
    urls += [
        "http://notexample.net/en/",
        "http://bare.net",
        "http://a.net:8080/",
        "http://ÄB.org/fr/?x#y",
    ]
    urls += [
        "http://example.com?/de/",
        "a/b://example.com/de/://c",
        "http://tie.test/",
        "http://planet/",
        None,
    ]
    urls += [
        "http://" + "a." * 20_000 + "net/\n" + "b" * 50_000,
        *["http://hot.net/"] * 30,
    ]
    urls_df = table(
        [(url, "kept", "old") for url in urls],
        "url string, action string, verdict string",
    )
    verdicts = apply_url_rules(
        urls_df, table(rules + invalid_rules, RULE_SCHEMA), table([], LINKS_SCHEMA)
    )
    assert_rows_equal(
        verdicts,
        [(url, "kept", *reference_rule_match(url, rules), None) for url in urls],
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(table):
    links = [
        ("http://short.test/a", "https://hop.test/b?utm_source=x"),
        ("http://hop.test:80/b#top", "http://spam.net/never-crawled"),
        ("http://example.net/en/", "http://short.test/a"),
        ("http://example.net/en/", "http://beyond.test/"),
        ("http://clean.test/", "http://example.org/fr/"),
        ("http://clean.test/", None),
        ("not a url", "http://spam.net/never-crawled"),
    ]
    expected = [
        ("http://short.test/a", "block", "http://spam.net/never-crawled"),
        ("https://BEYOND.test", "block", "http://spam.net/never-crawled"),
        ("http://example.net/en/", "allow", None),
        ("http://short.test/a?page=2", "allow", None),
        ("http://clean.test/", "allow", None),
        ("not a url", "allow", None),
    ]
    urls_df = table([row[:1] for row in expected], "url string")
    rules_df = table(jobs.URL_RULES, RULE_SCHEMA)
    assert_rows_equal(
        apply_url_rules(urls_df, rules_df, table(links, LINKS_SCHEMA)).select(
            "url", "verdict", "blocked_alias"
        ),
        expected,
    )


def test_empty_tables(table):
    assert (
        apply_url_rules(
            table([], "url string"), table([], RULE_SCHEMA), table([], LINKS_SCHEMA)
        ).collect()
        == []
    )


def test_resolve_url_matches_urljoin(table):
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//other.test/x",
        "?y",
        "g?y#s",
        "..",
        "../g",
        "../../../g",
        "ftp://z/",
        ".",
    ]
    cases = [
        (base, reference)
        for base in ("http://a.test/b/c/d?q", "https://a.test")
        for reference in references
    ]
    resolved = table(cases, "base string, reference string").select(
        resolve_url(col("base"), col("reference"))
    )
    assert [row[0] for row in resolved.collect()] == [urljoin(*case) for case in cases]


def test_extracts_links_from_tags_ignoring_comments_and_scripts(table):
    pages = [
        '<link rel="stylesheet" href="/canonical.css"><LINK HREF=/one REL=canonical>',
        "<link rel='alternate canonical' data-href='/no' href=' two?a=1&amp;b=2 '/>",
        """<meta http-equiv="Refresh" content="0; URL='http://b.test/three'">""",
        '<meta http-equiv="refresh" content="30"><meta name="refresh" content="0;url=/no">',
        '<!-- <link rel="canonical" href="/no"> --><script>"<link rel=canonical href=/no>"</script>',
        "<p>"
        + "long " * 50_000
        + '<link rel="canonical" href="/four"><!-- unclosed'
        + "<" * 50_000,
        None,
    ]
    rows = [*(("http://a.test/dir/page", html) for html in pages), (None, pages[0])]
    targets = (
        extract_page_links(table(rows, "url string, html string"))
        .filter("source != target")
        .select("target")
    )
    expected = [
        "http://a.test/one",
        "http://a.test/dir/two?a=1&b=2",
        "http://b.test/three",
        "http://a.test/four",
    ]
    assert_rows_equal(targets, [(target,) for target in expected])


def test_url_job_matches_reference_without_python_udfs(spark, small_tables):
    verdicts = jobs.url_verdicts(spark, small_tables)
    pages = read_sample_rows(small_tables, "pages")
    assert_rows_equal(
        verdicts,
        [
            (page["page_id"], *reference_rule_match(page["url"], jobs.URL_RULES), None)
            for page in pages
        ],
    )
    assert "Python" not in get_final_plan(verdicts)
