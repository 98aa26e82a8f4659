"""Tests for URL filtering and link extraction. All pages and URLs are synthetic."""

import re
from urllib.parse import urljoin

from pyspark.sql import functions as F

from tallyhouse.llm.queries import ALLOWED_URLS, BLOCKED_URLS, url_verdicts
from tallyhouse.llm.urls import (
    apply_url_rules,
    extract_page_links,
    resolve_url,
    build_rule_table,
)
from tallyhouse.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_canonical_html(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


def expected_url_rule_row(page_id: int, url: str | None) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        rule
        for rule in ALLOWED_URLS + BLOCKED_URLS
        if f".{host}".endswith(f".{rule[: rule.index('/')]}")
        and path.startswith(rule[rule.index("/") :])
    ]
    rule = max(matching_rules, key=len, default=None)
    return page_id, host, path, rule, "block" if rule in BLOCKED_URLS else "allow"


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    urls = [
        "https://WWW.Example.ORG/en/12?x#y",
        "https://example.org/en/2",
        "https://example.org/ES/",
        "https://badexample.org/es/",
        "https://example.org",
        "https://example.org:8080/es/",
        "https://É.com/de/\n",
        "x://com/fr/?next=http://a.com/de/",
        "https://a.com?/de/",
        "https://" + "a." * 50_000 + "com/de/" + "b" * 100_000,
        "a.com/de/",
        "://",
        "",
        None,
    ]
    rows = [(page_id, url, None) for page_id, url in enumerate(urls)] + [
        (0, urls[0], None),
        (None, urls[1], ""),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA),
        "host",
        "rule",
        "node",
        "tag",
        "target",
    )
    verdicts_df = apply_url_rules(
        pages_df, build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS)
    )
    assert_same_rows(
        verdicts_df,
        [(*expected_url_rule_row(page_id, url), None) for page_id, url, _ in rows],
    )


def test_block_verdict_propagates_to_aliases_unless_allowlisted(spark):
    rows = [
        (1, "http://spam.test/a", ""),
        (2, "http://mirror.test/x", make_canonical_html("https://SPAM.test/a#top")),
        (
            3,
            "https://mirror.test/dir/y",
            "<META HTTP-EQUIV=Refresh CONTENT=\"0; URL='../x'\">",
        ),
        (4, "http://trusted.test/", make_canonical_html("//mirror.test/dir/y")),
        (5, "http://behind.test/", make_canonical_html("http://trusted.test")),
        (6, "http://short.test/1", None),
        (7, "http://mirror.test/x?other", ""),
        (8, "http://clean.test/a", make_canonical_html("b")),
        (9, "http://clean.test/b", make_canonical_html("/a")),
        (10, None, make_canonical_html("http://spam.test/a")),
        (11, "http://tie.test/", make_canonical_html("http://tie.test/")),
    ]
    redirects = [
        ("http://short.test/1", "http://hop.test/"),
        ("http://hop.test/", "http://spam.test/unseen"),
        (None, None),
    ]
    rules_df = build_rule_table(
        spark, allow=["trusted.test/", "tie.test/"], block=["spam.test/", "tie.test/"]
    )
    verdicts_df = apply_url_rules(
        spark.createDataFrame(rows, PAGES_SCHEMA),
        rules_df,
        spark.createDataFrame(redirects, ["url", "target"]),
    )
    pages = {row.page_id: row for row in verdicts_df.collect()}
    assert sorted(pages) == list(range(1, 12))
    assert {page_id for page_id, row in pages.items() if row.verdict == "block"} == {
        1,
        2,
        3,
        5,
        6,
    }
    expected_groups = {
        1: "behind.test/",
        4: "behind.test/",
        7: None,
        9: "clean.test/a",
        11: None,
    }
    assert {
        page_id: pages[page_id].alias_group for page_id in expected_groups
    } == expected_groups


def test_extracts_only_canonical_and_refresh_links_outside_comments_and_scripts(spark):
    html = (
        f"<!-- {make_canonical_html('/comment')} --><script>'{make_canonical_html('/script')}'</script>"
        '<link rel="stylesheet" href="/style"><meta http-equiv="refresh" content="30"><a rel="canonical" href="/a">'
        "<LINK href='/one?a=1&amp;b=2' REL='Canonical' /><meta content='5;/two' http-equiv='refresh'>"
    )
    links_df = extract_page_links(
        spark.createDataFrame([(1, "u", html + "<p>long" * 100_000)], PAGES_SCHEMA)
    )
    assert [row.target for row in links_df.collect()] == ["/one?a=1&b=2", "/two"]


def test_resolve_url_matches_urljoin(spark):
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//h/g",
        "?y",
        "g?y#s",
        ".",
        "..",
        "../g",
        "../../../g",
        "g/../h",
        "ftp://x/",
    ]
    cases = [
        (base, reference)
        for base in ("http://a/b/c/d?q", "https://a")
        for reference in references
    ]
    resolved_df = spark.createDataFrame(cases, ["base", "reference"]).select(
        resolve_url(F.col("base"), F.col("reference"))
    )
    assert [url for (url,) in resolved_df.collect()] == [
        urljoin(*case) for case in cases
    ]


def test_handles_empty_pages_and_rules(spark):
    assert (
        apply_url_rules(
            spark.createDataFrame([], PAGES_SCHEMA), build_rule_table(spark)
        ).collect()
        == []
    )


def test_url_verdicts_match_brute_force(spark, medium_dir):
    expected = [
        expected_url_rule_row(page.page_id, page.url)
        for page in read_table(spark, medium_dir, "pages").collect()
    ]
    assert_same_rows(url_verdicts(spark, medium_dir).drop("alias_group"), expected)
