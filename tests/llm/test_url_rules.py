"""Link targets relative to their page, on made-up addresses."""

from pyspark.sql import functions as F

from tracegraph.llm import url_rules


def test_relative_targets_are_resolved(spark):
    expected = {"page.html": "http://x.net/a/page.html", "../es/x": "http://x.net/es/x", "?id=1": "http://x.net/a/b?id=1",
                "/c/./d?q=../e": "http://x.net/c/d?q=../e", "..": "http://x.net/", "//y.org/z": "http://y.org/z",
                "https://y.org/z": "https://y.org/z", "mailto:me": None}
    found = spark.createDataFrame([(t,) for t in expected], "target string").select(
        "target", url_rules.resolved(F.col("target"), F.lit("http"), F.lit("x.net"), F.lit("/a/b")).alias("url"))
    assert {r.target: r.url for r in found.collect()} == expected


def test_a_relative_target_shares_its_verdict(spark):
    pages = spark.createDataFrame([(1, "http://x.net/a/b", '<link rel="canonical" href="../es/x">')], "page_id bigint, url string, html string")
    rules = spark.createDataFrame(url_rules.RULES, url_rules.RULE_SCHEMA)
    assert url_rules.judge_urls(pages, rules).first().verdict == "block"
