"""Predict whether a film's first run in theatres lasts at least four weeks of listed days.

Features use only what is known when a film opens: its detail values and its listing row on its
first listed day (rating, votes, popularity and position in that day's listing). The label is
the length of its first run, a maximal sequence of listed days consecutive among loaded days.
The model is a gradient-boosted tree classifier from Spark ML, trained on films that opened
before a cut-off day and applied to films that opened in a later window.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import distinct_ids, parse_date
from marquee.operators.clean import drop_null_keys
from marquee.operators.runs import listing_runs
from marquee.plans.listing import first_listed_rows
from marquee.sources.sinks import materialize
from marquee.sources.tables import load

LONG_RUN_DAYS = 28
NUMERIC_FEATURES = ["open_vote_average", "open_vote_count", "open_popularity", "open_position",
                    "runtime", "budget", "genres", "countries", "companies", "days_since_release",
                    "open_month", "has_homepage", "has_imdb"]


def long_run_examples(listing: DataFrame, details: DataFrame) -> DataFrame:
    """One row per film with listing rows and a detail row: ``first_date``, the ``days`` of its first run,
    ``label`` and the feature columns."""
    first_run = (listing_runs(listing).where(F.col("run_no") == 1)
                 .select("movie_id", F.col("run_start").alias("first_date"), "days",
                         (F.col("days") >= LONG_RUN_DAYS).cast("double").alias("label")))
    opening = (first_listed_rows(listing, ["vote_average", "vote_count", "popularity"]).groupBy("movie_id")
               .agg(F.min(F.struct("date", "vote_average", "vote_count", "popularity", "_pos")).alias("o"))
               .select("movie_id",
                       F.when(~F.isnan("o.vote_average"), F.col("o.vote_average")).alias("open_vote_average"),
                       F.col("o.vote_count").cast("double").alias("open_vote_count"),
                       F.when(~F.isnan("o.popularity"), F.col("o.popularity")).alias("open_popularity"),
                       F.col("o._pos").cast("double").alias("open_position")))
    d = drop_null_keys(details, ["movie_id"])
    per_film = d.groupBy("movie_id").agg(
        F.max("runtime").cast("double").alias("runtime"),
        F.max("budget").cast("double").alias("budget"),
        F.max(F.size("genres")).cast("double").alias("genres"),
        F.max(F.size("origin_countries")).cast("double").alias("countries"),
        F.max(F.size("production_companies")).cast("double").alias("companies"),
        F.min(parse_date(F.col("release_date"))).alias("release"),
        F.max((F.coalesce(F.col("homepage"), F.lit("")) != "").cast("double")).alias("has_homepage"),
        F.max((F.coalesce(F.col("imdb_id"), F.lit("")) != "").cast("double")).alias("has_imdb"),
        F.array_distinct(F.flatten(F.collect_list(
            F.transform(distinct_ids(F.col("genres")), lambda g: g.cast("string"))))).alias("genre_set"))
    ex = first_run.join(opening, "movie_id").join(per_film, "movie_id")
    return ex.withColumns({
        "days_since_release": F.datediff(F.to_date("first_date"), F.col("release")).cast("double"),
        "open_month": F.month(F.to_date("first_date")).cast("double"),
    })


def long_run_model(max_iter: int = 100, max_depth: int = 2, step: float = 0.05, seed: int = 7) -> Pipeline:
    """A binary bag of genres (every genre of the training films) and the numeric features -> shallow boosted trees with a small step, which hold up
    on a few hundred training films as well as on many thousands."""
    genres = CountVectorizer(inputCol="genre_set", outputCol="genre_bag", binary=True, vocabSize=2**31 - 1, minDF=1.0)
    features = VectorAssembler(inputCols=NUMERIC_FEATURES + ["genre_bag"], outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth,
                        stepSize=step, seed=seed, maxBins=64)
    return Pipeline(stages=[genres, features, gbt])


def predict_long_run_from(listing: DataFrame, details: DataFrame, train_before: str = "2024-01-01",
                          predict_from: str = "2024-01-01", predict_to: str = "2024-09-30") -> DataFrame:
    """``movie_id`` and ``prob`` for films first listed from ``predict_from`` to ``predict_to``,
    from a model fitted on films first listed before ``train_before``."""
    ex = long_run_examples(listing, details)
    # Unknown values become a sentinel far below any real value, so the trees can split them off.
    ex = ex.withColumns({c: F.when(F.col(c).isNull() | F.isnan(c), F.lit(-1.0e9)).otherwise(F.col(c))
                         for c in NUMERIC_FEATURES})
    # One film per row: staged once, then read by the fit (many passes) and the scoring.
    ex = materialize(ex)
    train = ex.where(F.col("first_date") < train_before)
    scored = ex.where((F.col("first_date") >= predict_from) & (F.col("first_date") <= predict_to))
    if train.isEmpty():
        # Nothing opened before the cut-off: no evidence either way.
        return scored.select("movie_id", F.lit(0.5).alias("prob"))
    model = long_run_model().fit(train)
    out = model.transform(scored)
    return out.select("movie_id", vector_to_array("probability")[1].alias("prob"))


def predict_long_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each film first listed in Jan-Sep 2024 stays listed 28+ days in its
    first run."""
    return predict_long_run_from(load(spark, tables_dir, "listing_history"), load(spark, tables_dir, "detail_history"))
