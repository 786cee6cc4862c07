"""URL verdicts: rules by longest fit, then exact membership of the block list."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import bloom
from shelfwise.llm import url_filter as urls

CASES = [
    ("http://Www.Example.ORG/es/x?q", "www.example.org", "/es/x", "example.org/es/", "block"),
    ("https://example.org/en/12#t", "example.org", "/en/12", "example.org/en/1", "block"),
    ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("https://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("http://a.com/fr/1", "a.com", "/fr/1", "com/fr/", "allow"),
    ("http://a.com/de/1", "a.com", "/de/1", "com/de/", "block"),
    ("http://a.com", "a.com", "", None, "allow"),
    ("http://a.com?u=http://b.org/", "a.com", "", None, "allow"),
    ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
    ("http://bad.net/page.html?utm_source=x", "bad.net", "/page.html", None, "block"),
    ("https://www.bad.net/page/#top", "www.bad.net", "/page/", None, "block"),
    ("https://www.bad.net/page?id=2&ref=a", "www.bad.net", "/page", None, "allow"),
]


@pytest.fixture
def pages(spark):
    return spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "page_id long, url string")


def listing(spark, addresses):
    return spark.createDataFrame([(u,) for u in addresses], "url string").select(
        urls.canonical(F.col("url")).alias("canonical"))


def test_rules_then_list(spark, pages):
    got = {r.page_id: tuple(r)[1:5] for r in urls.judge(
        pages, listing(spark, ["http://bad.net/page", "http://bad.net/page", None])).collect()}
    assert got == {i: c[1:] for i, c in enumerate(CASES)}


def test_empty_list_and_empty_pages(spark, pages):
    none = listing(spark, [None])
    assert urls.judge(pages, none).filter("listed").count() == 0
    assert urls.judge(pages.limit(0), none).count() == 0


def test_a_full_filter_only_costs_time(spark, monkeypatch):
    # One block for 500 listed URLs lets every URL through; the exact join still decides.
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
    pages = spark.range(1000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://h.net/"), "id").alias("url"))
    odd = pages.filter("page_id % 2 = 1").select(urls.canonical(F.col("url")).alias("canonical"))
    got = urls.judge(pages, odd).filter("verdict = 'block'")
    assert got.count() == 500 and got.filter("page_id % 2 = 0").count() == 0
