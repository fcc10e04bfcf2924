"""Exact quantiles of everything up to each day, for all days at once.

A day's quantiles cover its own rows and those of all earlier days, so no day's rows may be ranked
alone, and ranking each day's whole past would grow with the square of the history. Instead values are
counted per day first. All days then narrow down their wanted ranks together: the value range is cut
into buckets, a running sum over the days says how many values each bucket held on each day, and only
the buckets that some day needs are cut again, until they hold a single value. A hot day or value
is one row of the counts.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import lerp
from marquee.operators.quantiles import QUARTILE_NAMES, QUARTILES
from marquee.sources.sinks import discard, materialize


def quantiles_as_of(df: DataFrame, day: str, value: str, probs: Sequence[float] = QUARTILES,
                    names: Sequence[str] = QUARTILE_NAMES, buckets: int = 512) -> DataFrame:
    """Per distinct ``day``: ``n``, the rows up to and including it, and the interpolated quantiles of their
    ``value``. Rows with a NULL in either column are left out."""
    counts = materialize(df.where(F.col(day).isNotNull() & F.col(value).isNotNull())
                         .groupBy(F.col(day).alias("day"), F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c"))
                         .withColumn("span", F.lit("")))
    # One row per day, so that a single window can number and add them up.
    sizes = counts.groupBy("day").agg(F.sum("c").alias("c")).select("day", F.sum("c").over(Window.orderBy("day")).alias("n"))
    at = F.array(*[F.lit(p) * (F.col("n") - 1) for p in probs])
    days = materialize(sizes.withColumn("at", at))
    ranks = F.explode(F.array_distinct(F.flatten(F.transform("at", lambda h: F.array(F.floor(h), F.least(F.floor(h) + 1, F.col("n") - 1))))))
    wanted = days.select("day", ranks.alias("rank")).select("day", "rank", F.col("rank").alias("left"), F.lit("").alias("span"))
    found = None
    while True:
        placed, hits = _narrow(counts, wanted, buckets)
        discard(counts)
        done = hits.where("low = high").select("day", "rank", F.col("low").alias("v"))
        found = done if found is None else found.union(done)
        wanted = hits.where("low < high").select("day", "rank", "left", "span")
        if wanted.isEmpty():
            discard(placed)
            break
        counts = materialize(placed.join(wanted.select("span").distinct(), "span", "left_semi"))
        discard(placed)
    values = found.groupBy("day").agg(F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("v"))
    rank = lambda i: F.floor(F.col("at")[i])
    edges = [lerp(F.col("v")[rank(i)], F.col("v")[F.least(rank(i) + 1, F.col("n") - 1)], F.col("at")[i] - rank(i)).alias(name)
             for i, name in enumerate(names)]
    return days.join(values, "day").select(F.col("day").alias(day), "n", *edges)


def _narrow(counts: DataFrame, wanted: DataFrame, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Cut each span of ``counts(day, v, c, span)`` into buckets, the new spans, and find the one that holds each row of
    ``wanted(day, rank, left, span)``, where ``left`` is the rank within the span. Returns the counts by new span, and
    the wanted rows with their new span and its lowest and highest value over all days."""
    largest = F.lit(sys.float_info.max)
    ends = counts.groupBy("span").agg(F.min("v").alias("low"), F.max("v").alias("high"))
    bottom, top = F.greatest("low", -largest) / 2, F.least("high", largest) / 2
    share = F.when(top > bottom, (F.col("v") / 2 - bottom) / (top - bottom) * buckets).otherwise(0.0)
    bucket = (F.when(F.col("v") >= F.col("high"), buckets - 1).when(F.col("v") <= F.col("low"), 0)
              .otherwise(F.floor(F.greatest(F.lit(0.0), F.least(share, F.lit(buckets - 1.0))))).cast("int"))
    placed = materialize(counts.join(ends, "span").select(
        "day", "v", "c", F.concat("span", F.lpad(F.hex(bucket), 8, "0")).alias("span")))

    parent = F.expr("left(span, length(span) - 8)")
    cells = placed.groupBy("span").agg(F.min("v").alias("low"), F.max("v").alias("high")).withColumn("parent", parent)
    asked = wanted.select("day", F.col("span").alias("parent")).distinct().join(cells.select("parent", "span"), "parent")
    # Counts and questions in one sorted stream per bucket: at most two rows a day.
    both = placed.select("span", "day", "c", F.lit(False).alias("asked")).union(asked.select("span", "day", F.lit(0), F.lit(True)))
    by_day = both.groupBy("span", "day").agg(F.sum("c").alias("c"), F.bool_or("asked").alias("asked"))
    held = (by_day.withColumn("held", F.sum("c").over(Window.partitionBy("span").orderBy("day"))).where("asked")
            .withColumn("parent", parent))
    upto = F.sum("held").over(Window.partitionBy("day", "parent").orderBy("span"))
    ranges = held.select("day", "parent", "span", "held", upto.alias("end"))
    hits = (wanted.withColumnRenamed("span", "parent").join(ranges, ["day", "parent"])
            .where("left < end AND left >= end - held")
            .select("day", "rank", (F.col("left") - F.col("end") + F.col("held")).alias("left"), "span")
            .join(cells.drop("parent"), "span"))
    return placed, materialize(hits)
