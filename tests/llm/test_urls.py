"""Tests for URL classification. All URLs are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, format_string

from tests.support.compare import to_sorted_rows
from tunelake.llm import urls
from tunelake.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    bloom_probe,
    classify_urls,
    flag_listed_pages,
)

RULES = [
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(ALLOW, "org", "/fr/"),
]


def pages(spark, *page_urls):
    return spark.createDataFrame(
        list(enumerate(page_urls)), "page_id bigint, url string"
    )


def make_pages_df(spark, end, step=1):
    return spark.range(0, end, step).withColumn(
        "url", format_string("http://a.example/%d", "id")
    )


def test_uses_longest_matching_rule_and_falls_back_to_blocklist(spark):
    cases = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net?to=/en/": ("example.net", "", None, ALLOW),
        "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "x://net/a\nb://c": ("net", "/a\nb://c", "net/", BLOCK),
        "http://İÉ.example/": ("İÉ.example", "/", None, ALLOW),
        "http://example.org/fr/listed": ("example.org", "/fr/listed", "org/fr/", ALLOW),
        "http://example.org/listed": ("example.org", "/listed", None, BLOCK),
        f"http://a.example/{'x' * 100_000}": (
            "a.example",
            f"/{'x' * 100_000}",
            None,
            ALLOW,
        ),
        "example.net/listed": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist_df = pages(
        spark, None, "", *(url for url in cases if url and "listed" in url)
    )
    classified_df = classify_urls(
        pages(spark, *cases), blocklist_df.union(blocklist_df), RULES
    ).orderBy("page_id")
    assert [
        tuple(row)
        for row in classified_df.select("host", "path", "rule", "verdict").collect()
    ] == list(cases.values())
    assert not re.search(
        "Python|Pandas|Arrow",
        classified_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_blocklist_matches_only_equivalent_urls(spark):
    equivalent_urls = [
        "https://WWW.a.example:443/p/?b=2&a=1#top",
        "ftp://me@a.example./p/index.html?utm_source=x&a=1&&b=2",
    ]
    different_urls = [
        "http://a.example/P?a=1&b=2",
        "http://a.example/p?a=1",
        "http://a.example:8080/p?a=1&b=2",
    ]
    flagged_df = flag_listed_pages(
        pages(spark, *equivalent_urls, *different_urls),
        pages(spark, "http://a.example/p?a=1&b=2"),
    )
    assert {row.url for row in flagged_df.where("is_listed").collect()} == set(
        equivalent_urls
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probed_df = bloom_probe(
        make_pages_df(spark, 200_000),
        make_pages_df(spark, 200_000, 10),
        "url",
        "passes",
    )
    (_, false_positives), (_, true_positives) = to_sorted_rows(
        probed_df.where("passes").groupBy(col("id") % 10 == 0).count()
    )
    assert true_positives == 20_000 and false_positives < 0.003 * 180_000


@pytest.mark.parametrize("broadcast_blocks", [1 << 21, 0])
def test_exact_join_removes_false_positives_from_saturated_bloom_filter(
    spark, monkeypatch, broadcast_blocks
):
    monkeypatch.setattr(urls, "URLS_PER_BLOCK", 200)
    monkeypatch.setattr(urls, "MAX_BROADCAST_BLOCKS", broadcast_blocks)
    flagged_df = flag_listed_pages(
        make_pages_df(spark, 5000), make_pages_df(spark, 5000, 10)
    )
    assert sorted(to_sorted_rows(flagged_df.select("id", "is_listed"))) == [
        (i, i % 10 == 0) for i in range(5000)
    ]


def test_handles_duplicates_null_ids_column_name_collisions_and_empty_tables(spark):
    row = (None, "http://a.example/", "mine", "old", "mine")
    df = spark.createDataFrame(
        [row, row],
        "page_id bigint, url string, block string, verdict string, words string",
    )
    classified_df = classify_urls(df, df).select("page_id", "block", "verdict", "words")
    assert to_sorted_rows(classified_df) == [(None, "mine", BLOCK, "mine")] * 2
    assert (
        to_sorted_rows(classify_urls(df, df.limit(0)).select("verdict"))
        == [(ALLOW,)] * 2
    )
    assert classify_urls(df.limit(0), df, RULES).count() == 0
