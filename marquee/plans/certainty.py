"""How certain the listing shares of languages and countries are.

A share would have come out differently with other films. The bootstrap draws as many films anew, with
replacement, many times over; the spread of the shares is the uncertainty. Instead of drawing, every film
gets a Poisson number of copies in each draw, independently of all others, so that all draws are made in one
pass over the films, wherever they are stored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.clean import drop_null_keys
from marquee.operators.incremental import restrict_to_keys
from marquee.plans.catalog import film_languages
from marquee.plans.dimensions import film_countries
from marquee.plans.history import listed_days_per_film
from marquee.sources.sinks import materialize
from marquee.sources.tables import load

DRAWS = 1000
TOGETHER = 2000  # films whose copies are drawn at once


def drawn_sums(films: DataFrame, draws: int = DRAWS) -> DataFrame:
    """``films(id, weight, groups array<struct<kind, code>>)`` -> ``(kind, code, draw, total)``, the weight of each
    group in each draw; that of all films has a NULL ``kind``. The copies follow from the films' ids. Each task
    sends one number per group and draw."""
    def add(batches):
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(at, TOGETHER)
                rng = np.random.default_rng(np.asarray(part.column("id")).astype(np.uint64))
                drawn = rng.poisson(1, (part.num_rows, draws)) * np.asarray(part.column("weight"))[:, None]
                own: dict[tuple, list[int]] = {(None, None): list(range(part.num_rows))}
                for i, groups in enumerate(part.column("groups").to_pylist()):
                    for g in groups:
                        own.setdefault((g["kind"], g["code"]), []).append(i)
                for g, rows in own.items():
                    sums[g] = sums.get(g, 0) + drawn[rows].sum(0)
        for (kind, code), total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([kind] * draws, pa.string()), pa.array([code] * draws, pa.string()),
                                              pa.array(np.arange(draws, dtype=np.int32)), pa.array(total.astype(np.int64))],
                                             ["kind", "code", "draw", "total"])
    return (films.mapInArrow(add, "kind string, code string, draw int, total long")
            .groupBy("kind", "code", "draw").agg(F.sum("total").alias("total")))


def share_intervals(films: DataFrame, draws: int = DRAWS, confidence: float = 0.95) -> DataFrame:
    """Per group its ``films``, its share of all weight (``share``) and the interval ``low`` to ``high`` of that
    share over the draws. A group that a draw misses has the share 0 there."""
    sums = materialize(drawn_sums(films, draws))
    whole = sums.where("kind IS NULL").select("draw", F.col("total").alias("whole"))
    shares = sums.where("kind IS NOT NULL").join(whole, "draw").withColumn("share", F.coalesce(F.try_divide("total", "whole"), F.lit(0.0)))
    tail = (1 - confidence) / 2
    spread = shares.groupBy("kind", "code").agg(F.percentile("share", F.lit(tail)).alias("low"), F.percentile("share", F.lit(1 - tail)).alias("high"))
    stated = films.select("weight", F.explode("groups").alias("g")).groupBy(F.col("g.kind").alias("kind"), F.col("g.code").alias("code")).agg(
        F.count(F.lit(1)).alias("films"), F.sum("weight").alias("weight"))
    both = stated.join(spread.withColumnsRenamed({"kind": "k", "code": "c"}), F.col("kind").eqNullSafe(F.col("k")) & F.col("code").eqNullSafe(F.col("c")))
    return both.select("kind", "code", "films", (F.col("weight") / films.agg(F.sum("weight")).scalar()).alias("share"), "low", "high")


def representation_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of listed film days per original language and per origin country, with a 95% interval."""
    details = drop_null_keys(load(spark, tables_dir, "detail_history"), ["movie_id"])
    groups = film_languages(details).select("movie_id", F.lit("language").alias("kind"), F.col("original_language").alias("code")).union(
        film_countries(details).select("movie_id", F.lit("country"), "country_code"))
    days = restrict_to_keys(listed_days_per_film(load(spark, tables_dir, "listing_history")), details, ["movie_id"])
    films = materialize(days.join(groups.groupBy("movie_id").agg(F.collect_list(F.struct("kind", "code")).alias("groups")), "movie_id")
                        .select(F.col("movie_id").alias("id"), F.col("days_listed").alias("weight"), "groups"))
    return share_intervals(films).withColumnRenamed("share", "day_share")
