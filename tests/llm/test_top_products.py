"""Results equal brute force, with ties, repeated vectors and odd rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from marquee.llm import top_products


def plain(rows, k=10):
    good = {(i, tuple(math.floor(1024 * x) for x in v)) for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q, a in good:
        if q % 100 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in good if i != q)[:k]
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    return out


def test_equal_to_brute_force(spark, monkeypatch):
    for name, value in (("BLOCK_ROWS", 64), ("QUERY_ROWS", 3), ("LANE_BLOCKS", 4)):
        monkeypatch.setattr(top_products, name, value)
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 1) * 0.5**k for k in range(8)]) for i in range(900)]
    rows += [(i, [0.5] * 8) for i in range(900, 1400)]
    rows += [(1400, None), (1500, [None, 1.0]), (1501, [float("nan")]), (1600, []), (1700, [1.0]), (1701, [float("inf")]), (1700, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    got = top_products.top_products(df, F.col("vec_id") % 100 == 0).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain(rows)


def test_few_and_no_rows(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0, -1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert set(map(tuple, top_products.top_products(df, F.col("vec_id") % 100 == 0).collect())) == plain(rows)
    assert top_products.top_products(df.limit(0), F.col("vec_id") % 100 == 0).collect() == []
