"""Predict the votes a film has at the end of its first run from its details and first week.

Votes of a film in theatres grow by about the same number each day, so its first week shows how fast they
grow, but not for how long. A linear regression on the logarithm of the run's length learns that
from the rating, the budget and the genres of earlier films. The prediction carries the
film's own growth on to the end of the expected run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans.listing import first_listed_rows
from marquee.plans.prediction import long_run_examples
from marquee.sources.sinks import materialize
from marquee.sources.tables import load

FIRST_DAYS = 7


def vote_examples(listing: DataFrame, details: DataFrame) -> DataFrame:
    """One row per film with details, a first run of at least seven listed days and a vote count on one of these. Beside the
    features: ``days`` of the run, the latest count of the first week (``seen_votes`` on day ``seen_day``), the
    votes gained per day (``growth``), and ``final_votes``, the last count of the run."""
    films = long_run_examples(listing, details).where(F.col("days") >= FIRST_DAYS)
    day = F.row_number().over(Window.partitionBy("movie_id").orderBy("date"))
    counted = (first_listed_rows(listing, ["vote_count"]).withColumn("day", day).join(films.select("movie_id", "days"), "movie_id")
               .where("day <= days AND vote_count IS NOT NULL"))
    early = lambda c: F.when(F.col("day") <= FIRST_DAYS, F.col(c))
    votes = counted.groupBy("movie_id").agg(
        F.max_by("vote_count", "day").alias("final_votes"), F.max(early("day")).alias("seen_day"),
        F.max_by("vote_count", early("day")).alias("seen_votes"),
        F.greatest(F.lit(0.0), F.coalesce(F.regr_slope(early("vote_count"), early("day")), F.lit(0.0))).alias("growth"))
    return films.join(votes.where("seen_day IS NOT NULL"), "movie_id").withColumns({
        "log_days": F.log("days"), "log_budget": F.log1p(F.greatest(F.coalesce("budget", F.lit(0.0)), F.lit(0.0))),
        "has_budget": F.coalesce((F.col("budget") > 0).cast("double"), F.lit(0.0))})


def run_length_model() -> Pipeline:
    """Expected logarithm of the listed days of a first run."""
    genres = CountVectorizer(inputCol="genre_set", outputCol="genre_bag", binary=True, vocabSize=2**31 - 1, minDF=1.0)
    rating = Imputer(inputCols=["open_vote_average"], outputCols=["rating"])
    features = VectorAssembler(inputCols=["rating", "log_budget", "has_budget", "genre_bag"], outputCol="features")
    return Pipeline(stages=[genres, rating, features, LinearRegression(labelCol="log_days", predictionCol="expected", regParam=0.01)])


def predict_final_votes_from(listing: DataFrame, details: DataFrame, train_before: str = "2024-01-01",
                             predict_from: str = "2024-01-01", predict_to: str = "2024-09-30") -> DataFrame:
    """``movie_id`` and ``votes`` for films first listed from ``predict_from`` to ``predict_to``, learned from films first
    listed before ``train_before``. Without any of these, a film keeps the votes of its first week."""
    ex = materialize(vote_examples(listing, details))  # one film per row, read by several passes
    train = ex.where((F.col("first_date") < train_before) & F.col("open_vote_average").isNotNull())
    films = ex.where(F.col("first_date").between(predict_from, predict_to))
    if train.isEmpty():
        return films.select("movie_id", F.col("seen_votes").cast("double").alias("votes"))
    more_days = F.greatest(F.exp("expected") - F.col("seen_day"), F.lit(FIRST_DAYS) - F.col("seen_day"))
    return run_length_model().fit(train).transform(films).select(
        "movie_id", F.greatest(F.lit(0.0), F.col("seen_votes") + F.col("growth") * more_days).alias("votes"))


def predict_final_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes at the end of the first run for films first listed in the first nine months of 2024."""
    return predict_final_votes_from(load(spark, tables_dir, "listing_history"), load(spark, tables_dir, "detail_history"))
