"""Block or allow web pages by URL rules, and carry blocks over to pages that are the same one.

A rule names a host and the beginning of a path, and fits that host with all its subdomains. The
longest rule that fits decides. URLs without a rule are judged by what they lead to: redirects and
canonical links tie URLs together, and the connected components of these ties are aliases of one
page. If a rule blocks one alias, all others are blocked too, except those that a rule allows.

Rules meet URLs in a join on the host and each of its parents, so long lists work as short ones do.
Only URLs travel; pages themselves are read once, for their links.
"""

from __future__ import annotations

import re
from html import unescape
from html.entities import html5
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.graph import linked_components
from marquee.sources.sinks import materialize

ALLOW, BLOCK = "allow", "block"
RULES = (("org/", ALLOW), ("example.org/es/", BLOCK), ("example.org/en/1", BLOCK), ("com/fr/", ALLOW), ("com/de/", BLOCK))


def host_of(url: Column) -> Column:
    """What is between the first ``://`` and the next ``/``, ``?`` or ``#``, A to Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to the next ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


# In attributes a name without a semicolon is no reference if a letter, digit or = follows, as in ?a=1&copy=2.
REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*(?:;|(?![=A-Za-z0-9;])))")


def resolve(page: str, target: str) -> str | None:
    """The URL that ``target``, as written in an attribute of the page at ``page``, leads to."""
    target = REFERENCE.sub(lambda m: unescape(m[0]) if m[0][1] == "#" else html5.get(m[0][1:], m[0]), target).strip()
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", target):
        return target
    try:
        return urljoin(page, target)
    except ValueError:  # not a URL, such as one with half a pair of brackets
        return None


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(a, b)`` ties from each page's URL to its canonical link and to where it sends the reader on.
    Relative targets start from the page's own URL."""
    tags = F.regexp_extract_all(F.col(html), F.lit(r"(?is)<(?:link|meta)\s[^>]*>"), F.lit(0))
    value = lambda tag: F.when(
        tag.rlike(r"""(?i)rel\s*=\s*["']?canonical"""), F.regexp_extract(tag, r"""(?i)href\s*=\s*["']?([^"'\s>]+)""", 1)).when(
        tag.rlike(r"""(?i)http-equiv\s*=\s*["']?refresh"""), F.regexp_extract(tag, r"""(?i)url\s*=\s*["']?([^"'\s>]+)""", 1))

    def resolved(urls: pa.Array, targets: pa.Array) -> pa.Array:
        return pa.array([resolve(*pair) for pair in zip(urls.to_pylist(), targets.to_pylist(), strict=True)], pa.string())
    found = (pages.where(F.col(url).isNotNull()).select(F.col(url).alias("a"), F.explode(F.transform(tags, value)).alias("target"))
             .where("target <> ''").distinct())
    return (found.select("a", F.arrow_udf(resolved, "string")("a", "target").alias("b"))
            .where(F.col("b").rlike("^[A-Za-z][A-Za-z0-9+.-]*://")).distinct())


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls(url)``, each once, with ``host``, ``path`` and the ``rule`` and ``verdict`` of the longest
    rule that fits, or NULL. Of two rules as long, the one that allows wins, then the first by name.
    ``rules(rule, verdict)`` are written as host and path, like ``example.org/en/``."""
    parts = urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = rules.where("rule IS NOT NULL").select("rule", "verdict", F.regexp_extract("rule", r"(?s)^([^/]*)", 1).alias("on"),
                                                   F.regexp_extract("rule", r"(?s)^[^/]*(.*)", 1).alias("start"))
    labels = F.split("host", r"\.")
    # Only parents as long as some rule's host, however many labels a host has.
    longest = known.agg(F.coalesce(F.max(F.size(F.split("on", r"\."))), F.lit(1))).first()[0]
    parents = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(longest))), lambda k: F.array_join(F.slice(labels, -k, k), "."))
    fits = (parts.where("host <> ''").withColumn("on", F.explode(parents)).join(known, "on").where(F.expr("startswith(path, start)"))
            .groupBy("url").agg(F.min(F.struct(-F.length("rule"), F.col("verdict") != ALLOW, "rule", "verdict")).alias("best"))
            .select("url", "best.rule", "best.verdict"))
    return parts.join(fits, "url", "left")


def judge_urls(urls: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``urls(url)`` -> ``url``, ``host``, ``path``, ``rule``, ``verdict`` for each distinct URL, with the
    verdicts of aliases taken over where no rule fits. ``links(a, b)`` may name URLs that are not in
    ``urls``; rules speak for them as well. Without a rule or a blocked alias a URL is allowed."""
    links = materialize(links.where("a IS NOT NULL AND b IS NOT NULL"))
    every = urls.select("url").union(links.select("a")).union(links.select("b")).where("url IS NOT NULL").distinct()
    ruled = materialize(apply_rules(every, rules))
    alias = materialize(linked_components(links).withColumnRenamed("item", "url"))
    blocked = (alias.join(ruled.where(F.col("verdict") == BLOCK).select("url"), "url").select("component").distinct()
               .withColumn("tainted", F.lit(True)))
    aliases = alias.join(blocked, "component").select("url", "tainted")
    verdict = F.coalesce("verdict", F.when(F.col("tainted"), BLOCK), F.lit(ALLOW))
    return (ruled.join(urls.select("url").distinct(), "url", "left_semi").join(aliases, "url", "left")
            .select("url", "host", "path", "rule", verdict.alias("verdict")))


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """A verdict for every row of ``pages(page_id, url, html)``. A NULL URL has an empty host and path
    and is allowed."""
    found = judge_urls(pages.select("url"), rules, page_links(pages))
    return pages.select("page_id", "url").join(found, "url", "left").select(
        "page_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "rule",
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts of the standard rules on all stored pages."""
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    return judge_pages(spark.read.parquet(f"{tables}/pages.parquet"), rules)
