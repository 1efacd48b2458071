"""Tests for URL rules and the path-template tree. All URLs are synthetic."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import col

from ledgerframe.llm.queries import URL_RULES, url_verdicts
from ledgerframe.llm.url_filter import TreeSettings, classify_urls
from ledgerframe.sources.database import create_literal_table
from tests.llm.corpus import with_extra_columns
from tests.support import collect_multiset, collect_by_key

SINGLE_LEVEL_SETTINGS = TreeSettings(levels=1, min_support=1)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    deep_path = "/x" * 20_000
    expected = [
        (
            "X://WWW.Example.com/en/A?#c",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "x://m.example.com/en/#/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("x://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("x://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://example.com?/en/", "example.com", "", None, "allow"),
        ("a://net/fr/\nb://com/", "net", "/fr/\nb://com/", "net/fr/", "block"),
        ("x://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        (f"://org{deep_path}", "org", deep_path, None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    urls_df = create_literal_table(spark, [row[:1] for row in expected], "url string")

    verdicts_df = classify_urls(
        with_extra_columns(urls_df, "Host", "shape", "row"),
        URL_RULES,
        settings=SINGLE_LEVEL_SETTINGS,
    )

    assert collect_multiset(
        verdicts_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(expected)
    assert verdicts_df.columns[:3] == ["url", "shape", "row"]


def test_tree_generalises_merges_and_blocks_templates_per_host(spark):
    slugs = [first + second for first in "abcde" for second in "vwxyz"]
    rows = [
        (f"x://a.org/{segment}/{slug}", True)
        for segment in ("tag", "search")
        for slug in slugs
    ]
    for segment in ("news", "faq"):
        rows += [(f"x://a.org/{segment}/{slug}", slug == "av") for slug in slugs]
    rows += [(f"x://a.org/forum/{slug}", slug < "d") for slug in slugs]
    rows += [(f"x://b.org/tag/{number}.html", False) for number in range(9)]
    rows += [("x://c.org/0123456789abcdef-77", True)]
    unlabelled_urls = ["a.org/tag/new", "a.org/news/new", "a.org/forum/new"]
    unlabelled_urls += ["b.org/tag/77.html", "d.org"]
    rows += [(f"x://{url}", None) for url in unlabelled_urls]
    pages_df = create_literal_table(spark, rows, "url string, spam boolean")

    verdicts_df = classify_urls(
        pages_df, is_bad=col("spam"), settings=TreeSettings(max_z=3)
    )

    actual = collect_by_key(verdicts_df, "url", "template", "bad_share", "verdict")
    assert [actual[f"x://{url}"] for url in unlabelled_urls] == [
        ("/{bad}/*", 51 / 52, "block"),
        ("/{good}/*", 3 / 52, "allow"),
        ("/forum/*", 16 / 27, "allow"),
        ("/tag/{n}.html", 1 / 11, "allow"),
        ("", None, "allow"),
    ]
    assert actual["x://c.org/0123456789abcdef-77"] == ("/*", 2 / 3, "allow")


def test_tree_distinguishes_branches_at_any_depth(spark):
    prefix, deep_path = "/a/b/c/d/e/f", "/x" * 20_000
    slugs = [first + second for first in "pq" for second in "vwxyz"]
    rows = [(f"x://a.org{prefix}/spam/{slug}", True) for slug in slugs]
    rows += [(f"x://a.org{prefix}/news/{slug}", False) for slug in slugs]
    rows += [(f"x://b.org{deep_path}", None)] * 5 + [(f"x://c.org{deep_path}", None)]

    verdicts_df = classify_urls(
        create_literal_table(spark, rows, "url string, spam boolean"), (), col("spam")
    )

    assert collect_multiset(verdicts_df, "template", "verdict") == {
        (f"{prefix}/spam/*", "block"): 10,
        (f"{prefix}/news/*", "allow"): 10,
        (deep_path, "allow"): 5,
        ("/*" * 20_000, "allow"): 1,
    }


def test_url_verdicts_blocks_spam_templates_when_no_rule_matches(spark, tmp_path):
    verdict_by_host = {
        "big-casino.org": "block",
        "big-casino.com": "allow",
        "roads.org": "allow",
    }
    expected = {
        f"x://{host}/de/{n}": verdict
        for host, verdict in verdict_by_host.items()
        for n in range(9)
    }
    expected |= {f"x://a.org/shop/Pills-{letter}": "block" for letter in "uvwxyz"}
    expected |= {
        "x://a.org/shop/other": "block",
        "x://a.org/news/other?ref=ads": "allow",
    }
    pages_df = create_literal_table(
        spark, enumerate(expected), "page_id long, url string"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))

    verdicts_df = url_verdicts(spark, str(tmp_path))

    assert collect_by_key(verdicts_df, "page_id", "verdict") == dict(
        enumerate(expected.values())
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(create_literal_table(spark, [], "url string")).collect() == []
