"""Tests for URL filtering. All URLs and pages are synthetic test data."""

from cliptally.llm.jobs import URL_RULES, url_verdicts
from cliptally.llm.urls import extract_alias_links, apply_url_rules, build_rule_table
from tests.llm.corpora import (
    assert_no_python,
    assert_input_columns_preserved,
    collect_rows,
    with_clashing_columns,
)

LINKS_SCHEMA = "url string, target string"
PAGES_SCHEMA = "page_id bigint, url string, html string"


def classify_urls(spark, urls, links=(), rules=URL_RULES) -> dict:
    pages = with_clashing_columns(
        spark.createDataFrame([(url,) for url in urls], "url string"), "host", "verdict"
    )
    rows = collect_rows(
        apply_url_rules(
            pages,
            build_rule_table(spark, rules),
            spark.createDataFrame(links, LINKS_SCHEMA),
        )
    )
    assert len(rows) == len(urls)
    assert_input_columns_preserved(rows)
    return {row["url"]: row for row in rows}


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://Blog.Example.COM/en/1?x=/y#z": (
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
        "http://a.www.example.com/en/2": (
            "a.www.example.com",
            "/en/2",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/2": ("notexample.com", "/en/2", "com/", "allow"),
        "http://example.com/EN/2": ("example.com", "/EN/2", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://É.net/fr/a\nb": ("É.net", "/fr/a\nb", "net/fr/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "http://a.org/r/http://b.net/fr/": (
            "a.org",
            "/r/http://b.net/fr/",
            None,
            "allow",
        ),
        f"x://{'a.' * 50_000}net/es/": (
            f"{'a.' * 50_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows_by_url = classify_urls(spark, [*expected, *expected])
    assert {
        url: (row["host"], row["path"], row["rule"], row["verdict"])
        for url, row in rows_by_url.items()
    } == expected


def test_allow_rule_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [
        ("block", "a.org", "/"),
        ("allow", "A.org", "/"),
        ("block", None, "/"),
        ("deny", "b.org", "/"),
    ]
    rows_by_url = classify_urls(
        spark,
        ["http://a.org/", "http://b.org/", "http://c.org"],
        rules=[*rules, ("block", "c.org", None)],
    )
    assert [
        (row["rule"], row["verdict"]) for _, row in sorted(rows_by_url.items())
    ] == [
        ("a.org/", "allow"),
        (None, "allow"),
        ("c.org", "block"),
    ]


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    chain = [f"http://hop.org/{n}" for n in range(12)]
    spokes = [f"http://spoke.org/{n}" for n in range(50)]
    links = [
        *zip(chain, chain[1:]),
        *((spoke, chain[0]) for spoke in spokes),
        (chain[-1], "http://uncrawled.net/fr/1"),
        ("http://allowed.com/", chain[3]),
        ("http://loop.org/a", "http://loop.org/b"),
        ("http://loop.org/b", "http://loop.org/a"),
        (None, chain[0]),
        (chain[0], "mailto:nobody"),
    ]
    blocked = [*chain[::2], *spokes, "https://HOP.org/5#top"]
    allowed = [
        "http://allowed.com/",
        "http://loop.org/a",
        "http://hop.org/5?page=2",
        None,
    ]
    rows_by_url = classify_urls(spark, blocked + allowed, links)
    assert {
        url: (row["verdict"], row["blocked_through"])
        for url, row in rows_by_url.items()
    } == {
        **dict.fromkeys(blocked, ("block", "uncrawled.net/fr/1")),
        **dict.fromkeys(allowed, ("allow", None)),
    }


def test_extracts_links_from_canonical_and_meta_refresh_tags(spark):
    expected = {
        '<link rel="canonical" href="https://b.org/x?a=1&amp;b=2">': "https://b.org/x?a=1&b=2",
        "<LINK\nHREF='//b.org/y' REL=canonical />": "http://b.org/y",
        "<link rel=canonical href=/root>": "http://a.org/root",
        '<link rel="canonical" href="../up/./p?q=../z">': "http://a.org/d/up/p?q=../z",
        '<link rel="canonical" href="../../../..">': "http://a.org/",
        '<meta http-equiv="Refresh" content="0; URL=\'next.html\'">': "http://a.org/d/e/next.html",
        '<link rel="stylesheet" href="/canonical.css"><meta name="x" content="0;url=/no">': None,
        '<!-- <link rel="canonical" href="/no"> --><script>"<link rel=canonical href=/no>"</script>': None,
        f'<p>{"long " * 100_000}</p><link rel="canonical" href="/late">': "http://a.org/late",
        "": None,
        None: None,
    }
    pages = spark.createDataFrame(
        [(n, f"http://a.org/d/e/{n}", html) for n, html in enumerate(expected)],
        PAGES_SCHEMA,
    )
    targets_by_url = dict(extract_alias_links(pages).collect())
    assert [
        targets_by_url.get(f"http://a.org/d/e/{n}") for n in range(len(expected))
    ] == list(expected.values())


def test_empty_tables(spark):
    pages = spark.createDataFrame([], PAGES_SCHEMA)
    assert (
        apply_url_rules(
            pages, build_rule_table(spark, []), extract_alias_links(pages)
        ).collect()
        == []
    )


def test_job_resolves_alias_links_without_python_udfs(spark, tmp_path):
    rows = [
        (1, "http://a.org/", '<link rel="canonical" href="http://b.net/es/">'),
        (2, "http://a.org/2", None),
    ]
    spark.createDataFrame(rows, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    verdicts = url_verdicts(spark, str(tmp_path))
    assert_no_python(verdicts)
    assert sorted(verdicts.collect()) == [
        (1, "a.org", "/", None, "block", "b.net/es/"),
        (2, "a.org", "/2", None, "allow", None),
    ]
