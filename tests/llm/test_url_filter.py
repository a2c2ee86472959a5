"""URL rules against a plain walk over all rules."""

import random

from isospark.llm import url_filter


def plain_verdict(url, rules):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_matches_a_plain_walk(spark):
    rules = [("org", "/", "allow"), ("b.org", "/x", "block"), ("b.org", "/x/é", "allow"), ("com", "", "block"), ("a.b.org", "/x", "allow")]
    urls = [None, "", "b.org/x", "http://", "HTTP://B.ORG", "http://b.org?x=/x", "http://b.org/X", "ftp://c.b.org/x#y", "http://b.org/x/é?q",
            "http://b.org:80/x", "http://xb.org/x1", "a://b://c.com/", "http://ÀB.Org/\nx", "http://org/", "http://" + "a." * 3000 + "b.org/x"]
    rng = random.Random(3)
    urls += ["".join(rng.choice(["http://", "a.", "b.", "org", "com", "/x", "/", "?", "#", "é"]) for _ in range(7)) for _ in range(300)]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls + urls[:20])], "page_id long, url string, rule string")
    out = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in out.collect()}
    assert got == {i: plain_verdict(u, rules) for i, u in enumerate(urls + urls[:20])}


def test_filter_passes_every_listed_key_and_few_others(spark):
    from pyspark.sql import functions as F

    listed = spark.range(5000).select(F.concat(F.lit("site"), "id").alias("key"))
    blocks, n = url_filter.bloom_filter(listed, "key")
    words = blocks.first()["blocks"]
    probe = spark.range(20_000).select("id", F.xxhash64(F.concat(F.lit("site"), "id")).alias("h"))
    rows = probe.select("id", F.pmod("h", F.lit(n)).alias("b"), url_filter._bits(F.col("h")).alias("m")).collect()
    passed = {r["id"] for r in rows if words[r["b"]] & r["m"] == r["m"]}
    assert set(range(5000)) <= passed
    assert len(passed) < 5000 + 0.05 * 15_000


def test_no_pages_or_no_rules(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://a.org/",)], "url string")
    assert url_filter.judge_urls(pages, rules, default="block").first()["verdict"] == "block"
    assert url_filter.judge_urls(pages.limit(0), rules).collect() == []
