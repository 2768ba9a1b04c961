"""Verdicts that spread over the links of made-up pages."""

import pytest
from pyspark.sql import functions as F

from pennant.llm import urls

RULES = [("allow", "org", "/"), ("block", "com", "/de/"), ("block", "net", "/x")]


@pytest.mark.parametrize("target,expected", [
    ("http://b.com/y", "http://b.com/y"), ("//b.com/y", "https://b.com/y"), ("/y/z?q#f", "https://a.net/y/z?q#f"), ("z", "https://a.net/p/z"),
    ("../z", "https://a.net/z"), ("../../../z/./w", "https://a.net/z/w"), ("?q=../1", "https://a.net/p/q?q=../1"), (".", "https://a.net/p/"),
    ("mailto:x", "mailto:x"), ("", None), (None, None),
])
def test_relative_targets(spark, target, expected):
    table = spark.createDataFrame([("https://a.net/p/q?r#s", target)], "url string, target string")
    assert table.select(urls.resolve(F.col("target"), F.col("url"))).first()[0] == expected


def test_verdicts_reach_pages_through_links(spark):
    canonical, refresh = '<LINK rel="canonical" href="{}">', "<meta http-equiv=refresh content='0; url={}'>"
    pages = [
        (1, "https://a.com/de/x", ""),  # blocked by its own rule
        (2, "https://a.com/new", canonical.format("/de/x")),
        (3, "http://b.info/", refresh.format("https://a.com/new")),
        (4, "https://a.com/fr", canonical.format("../../de/y")),
        (5, "https://c.info/de/", canonical.format("//c.org/de/")),  # one allowed address outweighs blocked ones
        (6, "https://a.com/de/z", refresh.format("https://c.info/de/")),
        (7, "https://d.info/z", refresh.format("https://a.com/de/z")),
        (8, "https://e.info/z", None),
        (9, None, canonical.format("/de/x")),
        (10, "no address", canonical.format("/de/x")),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    found = urls.judge_urls(table, rules, urls.page_links(table)).collect()
    blocked = {r["page_id"] for r in found if r["verdict"] == "block"}
    assert len(found) == 10 and blocked == {1, 2, 3, 4, 6}
    assert urls.judge_urls(table.limit(0), rules, urls.page_links(table.limit(0))).count() == 0
