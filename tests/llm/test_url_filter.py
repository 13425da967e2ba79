"""URL filter: parts, rules and held-out accuracy of the learned part."""

import re

from pyspark.sql import functions as F

from tarmac.llm import url_filter
from tarmac.llm.url_filter import Rule, judge, parse_rules

RULES = parse_rules("""
# made-up hosts
allow com/
block example.com/en/
allow www.example.com/en/
block net/es/
""")


def _plain(url):
    """(host, path, rule, verdict) by string functions."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_parts_and_rules(spark):
    urls = [None, "", "x", "http://", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/1?a=/b#c", "https://example.com/en/x",
            "https://a.example.com/en/", "https://notexample.com/en/x", "https://example.com/EN/x", "https://example.com/en",
            "ftp://a://b/c", "http://a.net/es/1", "http://a.net?x=/es/", "http://a.net#/es/", "//a.com/x", "http://ÀB.com/é/\n/x",
            "http://x.www.example.com/en/2", "http://user@a.com:80/x", "http://a.org/" + "x/" * 50_000, "https://example.com/en/x"]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id bigint, url string, host string, score string")
    got = {r.page_id: r for r in judge(pages, RULES).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = _plain(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == verdict or (rule is None and got[i].verdict in ("allow", "block"))
    assert RULES[0] == Rule("allow", "com", "/")


def test_nothing_to_learn(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x"), (1, None)], "page_id bigint, url string")
    assert [(r.rule, r.verdict, r.score) for r in judge(pages, RULES).collect()] == [(None, "allow", None)] * 2
    assert judge(pages.limit(0), RULES).count() == 0
    only = judge(spark.createDataFrame([(1, "http://a.net/es/x"), (2, "http://b.org/y")], "page_id bigint, url string"), RULES)
    assert {r.page_id: r.verdict for r in only.collect()} == {1: "block", 2: "block"}


def test_held_out_accuracy(spark):
    # Made-up sites: shops that should go are known by a word in the host or by a path of offers.
    kind = F.col("id") % 4
    host = F.concat(F.substring(F.md5(F.col("id").cast("string")), 1, 8), F.when(kind == 0, "-casino").otherwise(""), F.lit(".example.org"))
    path = F.concat(F.when(kind == 1, "/cheap-offers/").otherwise("/notes/"), F.substring(F.sha1(F.col("id").cast("string")), 1, 6))
    sites = spark.range(3000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://"), host, path).alias("url"),
                                     F.when(kind < 2, "block").otherwise("allow").alias("verdict"))
    judged = judge(sites.where("page_id >= 2000"), [], sites.where("page_id < 2000")).join(sites.withColumnRenamed("verdict", "own"), "page_id")
    assert judged.count() == 1000 and judged.where("own = verdict").count() >= 990


def test_overlapping_grams(spark):
    row = spark.createDataFrame([("ab", "/é😀x")], "h string, p string").select(url_filter._grams(F.col("h"), F.col("p")).alias("g")).first()
    text = {"h": "^ab$", "p": "/é😀x$"}
    assert row.g == [k + t[i:i + n] for k, t in text.items() for n in (2, 3, 4) for i in range(len(t) - n + 1)]
