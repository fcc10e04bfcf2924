"""Rules equal a plain loop; blocks reach aliases, but not those that a rule allows."""

from __future__ import annotations

import re

from marquee.llm import url_filter


def plain(url):
    if "://" not in (url or ""):
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    best = None
    for rule, verdict in url_filter.RULES:
        on, start = rule.split("/", 1)
        if (host == on or host.endswith("." + on)) and path.startswith("/" + start) and (best is None or len(rule) > len(best[0])):
            best = rule, verdict
    return host, path, *(best or (None, "allow"))


def test_stored_pages_and_odd_urls(spark, sf001):
    urls = [None, "", "org/", "http://", "x://ORG/", "http://a.Example.org/en/1?x", "http://example.org/en/2", "http://myexample.org/es/",
            "http://com", "http://com/fr/#", "a://b://com/de/", "http://x.com?/de/", "http://x.com/de/", "http://É.com/fr/", "x://a..org/",
            "http://a.com/de/\nx", "http://a.com/de/" + "z" * 50_000, "http://" + "a." * 20_000 + "com/de/"]
    odd = spark.createDataFrame([(-i - 1, u, None) for i, u in enumerate(urls * 2)], "page_id long, url string, html string")
    pages = spark.read.parquet(f"{sf001}/pages.parquet").union(odd)
    rules = spark.createDataFrame(url_filter.RULES, "rule string, verdict string")
    want = {r.page_id: plain(r.url) for r in pages.collect()}
    rows = url_filter.judge_pages(pages, rules).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == want[r.page_id]


def test_aliases(spark):
    link = '<head><LINK rel="canonical" href="{}"><meta charset=x></head>'
    jump = "<meta http-equiv=refresh content='0; url={}'>"
    rows = [(1, "http://a.net/x", link.format("http://b.com/de/1")), (2, "http://c.net/", jump.format("http://a.net/x")),
            (3, "http://d.org/", link.format("http://c.net/")), (4, "http://e.net/", link.format("/local")), (5, "http://f.net/", None),
            (6, "http://c.net/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame(url_filter.RULES, "rule string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_pages(pages, rules).collect()}
    assert got == {1: (None, "block"), 2: (None, "block"), 3: ("org/", "allow"), 4: (None, "allow"), 5: (None, "allow"), 6: (None, "block")}
    assert url_filter.judge_pages(pages.limit(0), rules).collect() == []


def test_relative_and_escaped_targets(spark):
    link, jump = '<link rel=canonical href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    rows = [("http://a.net/x/y", link.format("/new")), ("http://b.net/", jump.format("//host.net/x")), ("http://c.net/x/y", link.format("z?a=1&amp;b=2")),
            ("http://d.net/", link.format("http://e.net/?a=1&copy=2&#38;c")), ("http://f.net/", link.format("mailto:x")), ("http://g.net/", link.format("//[x"))]
    pages = spark.createDataFrame(rows, "url string, html string")
    assert {tuple(r) for r in url_filter.page_links(pages).collect()} == {
        ("http://a.net/x/y", "http://a.net/new"), ("http://b.net/", "http://host.net/x"), ("http://c.net/x/y", "http://c.net/x/z?a=1&b=2"),
        ("http://d.net/", "http://e.net/?a=1&copy=2&c")}
