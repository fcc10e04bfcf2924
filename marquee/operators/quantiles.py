"""Exact and approximate quantiles that stay distributed.

Exact quantiles use linear interpolation between the sorted values at 0-based positions
``floor(p*(n-1))`` and the next one. Spark's ``percentile`` aggregate keeps every distinct
value of the whole column in a single task's memory; instead the value range is cut into
equal-width buckets, bucket counts locate the buckets holding the wanted ranks, and those are cut
again over their own range until each holds one value. Only bucket counts reach the driver.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import lerp

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q1", "q2", "q3")


def _rank_positions(n: Column, p: float) -> tuple[Column, Column, Column]:
    h = F.lit(p) * (n - F.lit(1)).cast("double")
    lo = F.floor(h)
    hi = F.least(lo + F.lit(1), n - F.lit(1))
    return h, lo, hi


def lerp_value(lo: float, hi: float, t: float) -> float:
    """Python twin of :func:`marquee.functions.columns.lerp`."""
    d = hi - lo
    return hi - d * (1.0 - t) if t >= 0.5 else lo + d * t


def exact_quantile_values(df: DataFrame, value: str, probs: Sequence[float] = QUARTILES,
                          buckets: int = 4096, weight: str | None = None) -> tuple[list[float | None], int]:
    """Interpolated quantiles of the non-NULL ``value`` column and its count ``n``. With ``weight``, each row
    stands for so many equal ones.

    Small jobs over ``df`` (which should be cheap to rescan, e.g. staged): the count and range,
    then one aggregate per narrowing step, which returns at most ``buckets`` rows for each of the
    two ranks a probability needs. Steps repeat until every wanted bucket holds a single value.
    """
    vals = df.select(F.col(value).cast("double").alias("v"), (F.col(weight) if weight else F.lit(1)).alias("w")).where(F.col("v").isNotNull())
    st = vals.agg(F.coalesce(F.sum("w"), F.lit(0)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = int(st["n"])
    if n == 0:
        return [None] * len(probs), 0
    positions = []
    for p in probs:
        h = p * (n - 1)
        a = math.floor(h)
        positions.append((h, a, min(a + 1, n - 1)))
    wanted = sorted({r for _, a, b in positions for r in (a, b)})
    at = _values_at_ranks(vals, wanted, st["lo"], st["hi"], buckets)
    return [lerp_value(at[a], at[b], h - a) for h, a, b in positions], n


def _bucket_of(lo: float, hi: float, buckets: int) -> Column:
    """Bucket of ``v`` in [lo, hi], monotone in the value. The largest value always has the last
    bucket and the smallest the first, so a range of several values is split."""
    # Halves keep the width finite for extreme doubles; infinite ends and NaN count as the largest ones.
    bottom = lo if lo >= -sys.float_info.max else -sys.float_info.max
    top = hi if hi <= sys.float_info.max else sys.float_info.max
    width = top / 2 - bottom / 2
    if width > 0:
        share = (F.col("v") / 2 - F.lit(bottom / 2)) / F.lit(width) * buckets
        inner = F.floor(F.greatest(F.lit(0.0), F.least(share, F.lit(buckets - 1.0)))).cast("int")
    else:
        inner = F.lit(0)
    return F.when(F.col("v") >= F.lit(hi), buckets - 1).when(F.col("v") <= F.lit(lo), 0).otherwise(inner)


def _values_at_ranks(vals: DataFrame, ranks: list[int], lo: float, hi: float, buckets: int) -> dict[int, float]:
    """Values at 0-based ascending ``ranks`` of ``vals`` (column ``v``, all within [lo, hi])."""
    found: dict[int, float] = {}
    spans = [(lo, hi, 0, ranks)]  # disjoint ranges, each with the rank of its first value and the ranks wanted in it
    while spans:
        place = F.coalesce(*[F.when(F.col("v").between(F.lit(a), F.lit(b)), F.lit(i * buckets) + _bucket_of(a, b, buckets))
                             for i, (a, b, _, _) in enumerate(spans)])
        rows = (vals.groupBy(place.alias("place")).agg(F.sum("w").alias("c"), F.min("v").alias("lo"), F.max("v").alias("hi"))
                .where("place IS NOT NULL").withColumn("single", F.col("lo") == F.col("hi")).orderBy("place").collect())
        narrower = []
        for i, (_, _, first, wanted) in enumerate(spans):
            for r in rows:
                if r["place"] // buckets != i:
                    continue
                inside = [rank for rank in wanted if first <= rank < first + r["c"]]
                if inside and r["single"]:
                    found.update(dict.fromkeys(inside, r["lo"]))
                elif inside:
                    narrower.append((r["lo"], r["hi"], first, inside))
                first += r["c"]
        spans = narrower
    return found


def grouped_exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                            probs: Sequence[float] = QUARTILES,
                            names: Sequence[str] = QUARTILE_NAMES, buckets: int = 256) -> DataFrame:
    """Per group of ``keys``: ``n`` and the interpolated quantiles of ``value`` (NULLs ignored).

    Values are first counted per (group, value) with map-side combining. Each group's value
    range is then cut into ``buckets`` equal-width buckets; a window over the bucket counts of a
    group (at most ``buckets`` rows) gives each bucket's first rank, and distinct values are
    ranked inside (group, bucket) partitions. A group holding a large share of all rows is
    thereby spread over many tasks instead of being sorted in one.
    """
    keys = list(keys)
    vc = (df.where(F.col(value).isNotNull())
          .groupBy(*keys, F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c")))
    stats = vc.groupBy(*keys).agg(F.sum("c").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = F.col("hi") / 2 - F.col("lo") / 2
    bucket = F.when(width > 0, F.least(F.floor((F.col("v") / 2 - F.col("lo") / 2) / width * buckets),
                                       F.lit(buckets - 1))).otherwise(F.lit(0)).cast("int")
    vb = vc.join(stats, keys).withColumn("b", bucket)
    per_bucket = vb.groupBy(*keys, "b").agg(F.sum("c").alias("bc"))
    before = Window.partitionBy(*keys).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("start", F.coalesce(F.sum("bc").over(before), F.lit(0)))
    within = Window.partitionBy(*keys, "b").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (vb.join(per_bucket.select(*keys, "b", "start"), keys + ["b"])
              .withColumn("end", F.col("start") + F.sum("c").over(within)))
    first = F.col("end") - F.col("c")
    aggs, finals = [F.max("n").alias("n")], []
    for i, (p, name) in enumerate(zip(probs, names)):
        h, a, b = _rank_positions(F.col("n"), p)
        aggs += [F.max(F.when((first <= a) & (a < F.col("end")), F.col("v"))).alias(f"__lo{i}"),
                 F.max(F.when((first <= b) & (b < F.col("end")), F.col("v"))).alias(f"__hi{i}")]
        finals.append(lerp(F.col(f"__lo{i}"), F.col(f"__hi{i}"), h - a).alias(name))
    return ranked.groupBy(*keys).agg(*aggs).select(*keys, "n", *finals)


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float] = QUARTILES,
                     names: Sequence[str] = QUARTILE_NAMES, accuracy: int = 10000) -> DataFrame:
    """One row of quantiles that are actual column values within a rank error of about
    ``n / accuracy``, computed from mergeable per-partition summaries, plus the exact ``n``."""
    q = F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy)
    agg = df.where(F.col(value).isNotNull()).agg(q.alias("__q"), F.count(F.lit(1)).alias("n"))
    return agg.select(*[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)], "n")
