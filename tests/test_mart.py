"""The stored mart joins on the film without a shuffle; intervals cover the true share."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import functions as F

from marquee.plans.certainty import share_intervals
from marquee.plans.mart import build_film_mart, write_film_mart


def test_bucketed_mart_joins_without_an_exchange(spark, sf0001, scratch):
    mart, names = build_film_mart(spark, sf0001), [f"mart_{uuid.uuid4().hex}" for _ in range(2)]
    for name in names:
        write_film_mart(mart, name, f"{scratch}/{name}", buckets=4)
    one, two = map(spark.table, names)
    both = one.hint("merge").join(two.select("movie_id", F.col("runs").alias("again")), "movie_id")
    plan = both._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert both.count() == mart.count() > 0
    for name in names:
        spark.sql(f"DROP TABLE {name}")


def test_intervals_cover_the_true_share(spark):
    """Made-up films of which a third are in the group; the interval misses this share in few of many samples."""
    rng, rows = np.random.default_rng(9), []
    for sample in range(12):
        inside = rng.random(400) < 1 / 3
        rows.append([(sample * 1000 + i, int(rng.integers(1, 60)), [("in" if x else "out", None)]) for i, x in enumerate(inside)])
    hits = 0
    for films in rows:
        df = spark.createDataFrame(films, "id long, weight int, groups array<struct<kind:string,code:string>>")
        r = share_intervals(df, draws=400).where("kind = 'in'").first()
        d, x = np.array([f[1] for f in films]), np.array([f[2][0][0] == "in" for f in films])
        s = np.sqrt((d**2 * (x - r.share) ** 2).sum()) / d.sum()
        assert abs(r.low - (r.share - 1.96 * s)) < 0.4 * s and abs(r.high - (r.share + 1.96 * s)) < 0.4 * s
        hits += r.low <= 1 / 3 <= r.high
    assert hits >= 9
