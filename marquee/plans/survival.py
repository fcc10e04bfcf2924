"""How long films stay in theatres, with runs that are still going counted as unfinished, not as short."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.runs import listing_runs
from marquee.plans.catalog import film_genres
from marquee.plans.dimensions import film_countries
from marquee.sources.tables import load


def first_runs(listing: DataFrame) -> DataFrame:
    """Per film its first maximal stretch of listed days: ``movie_id``, ``run_start``, ``run_end``, ``days``."""
    return listing_runs(listing).where("run_no = 1").drop("run_no")


def genre_runs_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films and mean length of their first runs per genre and year in which the run began."""
    genres = film_genres(load(spark, tables_dir, "detail_history"))
    return (first_runs(load(spark, tables_dir, "listing_history")).join(genres, "movie_id")
            .groupBy("genre_id", F.substring("run_start", 1, 4).cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("films"), F.avg("days").alias("avg_run_days")))


def survival_estimate(spans: DataFrame, groups: list[str]) -> DataFrame:
    """Kaplan-Meier estimate over ``spans(groups..., days, finished)``: one row per group and length at which a
    span finished, with the spans ``at_risk`` (at least as long), those that ``ended`` there and ``survival``, the
    estimated share that lasts longer. Spans are counted by length first, so windows see one row per length."""
    lengths = spans.groupBy(*groups, "days").agg(F.count(F.lit(1)).alias("all"), F.count_if("finished").alias("ended"))
    longer = Window.partitionBy(*groups).orderBy(F.desc("days"))
    steps = lengths.withColumn("at_risk", F.sum("all").over(longer)).where("ended > 0")
    so_far = Window.partitionBy(*groups).orderBy("days")
    return steps.select(*groups, "days", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far).alias("survival"))


def theatre_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival of first runs per genre and per country. A run that includes the first loaded day has an
    unknown start and is left out; one that includes the last loaded day is unfinished."""
    listing, details = load(spark, tables_dir, "listing_history"), load(spark, tables_dir, "detail_history")
    loaded = listing.agg(F.struct(F.min("date").alias("first"), F.max("date").alias("last"))).scalar()
    runs = first_runs(listing).where(F.col("run_start") > loaded["first"]).select("movie_id", "days", (F.col("run_end") < loaded["last"]).alias("finished"))
    groups = (film_genres(details).select("movie_id", F.lit("genre").alias("kind"), F.col("genre_id").cast("string").alias("code"))
              .union(film_countries(details).select("movie_id", F.lit("country"), "country_code")))
    return survival_estimate(runs.join(groups, "movie_id"), ["kind", "code"])
