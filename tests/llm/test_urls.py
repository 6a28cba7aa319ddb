"""Tests for URL canonicalization and filtering. All URLs are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from offerloom.llm.bloom import BloomFilter
from offerloom.llm.queries import URL_RULES, url_verdicts
from offerloom.llm.urls import UrlRule, canonicalize_url, classify_urls
from tests.llm.corpus import make_dataframe, read_sample_rows
from tests.support import executed_plan, collect_as_map, count_values


def make_url_df(spark, urls):
    return make_dataframe(spark, [(url,) for url in urls], url=pa.string())


def test_longest_matching_rule_takes_precedence_over_block_list(spark):
    expected = {
        "HTTP://WWW.Example.COM/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/a": (
            "m.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/a": ("notexample.com", "/en/a", "com/", "allow"),
        "http://example.com/EN/listed": ("example.com", "/EN/listed", "com/", "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "://net/fr/\nx://y": ("net", "/fr/\nx://y", "net/fr/", "block"),
        "http://Ä.net/es": ("Ä.net", "/es", None, "allow"),
        "https://www.bad.org/listed/?utm_source=x": (
            "www.bad.org",
            "/listed/",
            None,
            "block",
        ),
        "https://bad.org/"
        + "x" * 100_000: ("bad.org", "/" + "x" * 100_000, None, "allow"),
        **{url: ("", "", None, "allow") for url in (None, "", "example.com/en/")},
    }
    block_list_df = make_url_df(
        spark,
        [
            "http://bad.org/listed",
            "http://bad.org/listed",
            "http://example.com/EN/listed",
            None,
            "",
        ],
    )
    pages_df = make_url_df(spark, expected).withColumn("Verdict", F.lit("old"))
    verdicts_df = classify_urls(pages_df, block_list_df, URL_RULES)
    assert (
        collect_as_map(verdicts_df, "url", "host", "path", "rule", "verdict")
        == expected
    )
    assert verdicts_df.columns == [
        *pages_df.columns[:-1],
        "host",
        "path",
        "rule",
        "verdict",
    ]


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTPS://user:pw@WWW.Site.org.:443//a/./b/?z=1&utm_medium=m&a=2#top": "site.org/a/b?a=2&z=1",
        "http://site.org/%61%2fb%zz%": "site.org/a%2Fb%zz%",
        "http://site.org:8080?ref=x": "site.org:8080/",
        "http://site.org/A?reference=x": "site.org/A?reference=x",
        "http:///path": None,
    }
    assert (
        collect_as_map(
            make_url_df(spark, expected).withColumn(
                "form", canonicalize_url(F.col("url"))
            ),
            "url",
            "form",
        )
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.of(spark.range(20_000), "id")
    candidates_df = spark.range(120_000).filter(bloom.might_contain(F.col("id")))
    hits = count_values(candidates_df.selectExpr("id < 20000 AS member"), "member")
    assert hits[True] == 20_000 and hits[False] < 300


def test_join_removes_false_positives_from_undersized_bloom_filter(spark):
    pages_df = make_url_df(spark, [f"http://a.org/{n % 2000}" for n in range(4000)])
    verdicts_df = classify_urls(
        pages_df,
        make_url_df(spark, [f"http://a.org/{n}" for n in range(0, 2000, 2)]),
        max_filter_bytes=64,
    )
    expected = {
        (f"http://a.org/{n}", "allow" if n % 2 else "block"): 2 for n in range(2000)
    }
    assert count_values(verdicts_df, "url", "verdict") == expected


def test_classifies_sample_pages_without_reading_html_column(spark, sample):
    pages = read_sample_rows(sample, "pages")
    blocked_page = next(page for page in pages if ".org/" in page["url"])
    verdicts_df = url_verdicts(
        spark, sample, block_list=make_url_df(spark, [blocked_page["url"]])
    )
    actual = collect_as_map(verdicts_df, "page_id", "rule", "verdict")
    assert len(actual) == len(pages)
    assert [
        page_id for page_id, outcome in actual.items() if outcome == (None, "block")
    ] == [blocked_page["page_id"]]
    assert "html" not in executed_plan(verdicts_df)


def test_handles_empty_input_and_rejects_invalid_rule(spark):
    urls_df = make_url_df(spark, ["http://a.org/"])
    empty_df = make_url_df(spark, [])
    assert (
        count_values(classify_urls(urls_df, empty_df), "verdict") == {"allow": 1}
        and classify_urls(empty_df, urls_df).collect() == []
    )
    with pytest.raises(ValueError, match="deny"):
        classify_urls(urls_df, empty_df, [UrlRule("deny", "org")])
