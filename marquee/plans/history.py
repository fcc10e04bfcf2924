"""Time-in-theatres and trend reports over the Bronze listing history.

All start from one of two deduplicated views: distinct film days, or the first row per
(movie_id, date) in load order. Both collapse reloaded copies map-side before any shuffle, so
a day loaded many times costs no more than a day loaded once after the first exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.runs import film_days, loaded_days, numbered_film_days
from marquee.operators.runs import listing_runs as runs_of_films
from marquee.plans.listing import first_listed_rows
from marquee.sources.tables import load


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "listing_history")


def listing_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each film's continuous runs in theatres."""
    return runs_of_films(_listing(spark, tables_dir))


def time_listed(listing: DataFrame) -> DataFrame:
    """Per film: first and last listed day, days listed and number of runs."""
    return (runs_of_films(listing).groupBy("movie_id")
            .agg(F.min("run_start").alias("first_date"), F.max("run_end").alias("last_date"),
                 F.sum("days").cast("int").alias("days_listed"), F.count(F.lit(1)).cast("int").alias("runs")))


def movie_time_listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time each film spent in the listing."""
    return time_listed(_listing(spark, tables_dir))


def rating_changes(listing: DataFrame) -> DataFrame:
    """Day-over-day change of each film's rating and vote count between consecutive listed
    days; NULL or NaN on either side gives a NULL change."""
    rows = first_listed_rows(listing, ["vote_average", "vote_count"])
    w = Window.partitionBy("movie_id").orderBy("date")
    prev = rows.select("movie_id", "date", "vote_average", "vote_count",
                       F.lag("date").over(w).alias("prev_date"),
                       F.lag("vote_average").over(w).alias("prev_avg"),
                       F.lag("vote_count").over(w).alias("prev_count"))
    clean_avg = lambda c: F.when(~F.isnan(c), c)
    return prev.where(F.col("prev_date").isNotNull()).select(
        "movie_id", "date", "prev_date",
        (clean_avg(F.col("vote_average")) - clean_avg(F.col("prev_avg"))).alias("vote_average_change"),
        (F.col("vote_count") - F.col("prev_count")).alias("vote_count_change"))


def daily_rating_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating and vote changes over the whole history."""
    return rating_changes(_listing(spark, tables_dir))


def vote_count_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes each film gained between its first and last day with a vote count."""
    rows = first_listed_rows(_listing(spark, tables_dir), ["vote_count"]).where(F.col("vote_count").isNotNull())
    g = rows.groupBy("movie_id").agg(F.min(F.struct("date", "vote_count")).alias("f"),
                                     F.max(F.struct("date", "vote_count")).alias("l"))
    return g.select("movie_id", F.col("f.date").alias("first_date"), F.col("l.date").alias("last_date"),
                    F.col("f.vote_count").alias("first_votes"), F.col("l.vote_count").alias("last_votes"),
                    (F.col("l.vote_count") - F.col("f.vote_count")).alias("gained"))


def daily_listing_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded day: films listed, films that entered and films that left since the previous
    loaded day. A film continues when it was also listed on the previous loaded day."""
    listing = _listing(spark, tables_dir)
    fd = numbered_film_days(listing)
    prev_day = F.lag("day_no").over(Window.partitionBy("movie_id").orderBy("day_no"))
    per_day = (fd.withColumn("continues", prev_day == F.col("day_no") - 1)
               .groupBy("day_no").agg(F.count(F.lit(1)).alias("listed"), F.count_if("continues").alias("stayed")))
    days = loaded_days(listing).join(per_day, "day_no", "left").fillna(0, ["listed", "stayed"])
    w = Window.orderBy("day_no")
    return days.select("date", F.col("listed").cast("bigint").alias("listed"),
                       (F.col("listed") - F.col("stayed")).cast("bigint").alias("entered"),
                       (F.coalesce(F.lag("listed").over(w), F.lit(0)) - F.col("stayed")).cast("bigint").alias("left"))


def latest_rows(listing: DataFrame) -> DataFrame:
    """Per film, its row on its latest listed day (first in load order on that day)."""
    rows = first_listed_rows(listing, ["title", "vote_average", "vote_count", "popularity"])
    latest = rows.groupBy("movie_id").agg(
        F.max(F.struct("date", "title", "vote_average", "vote_count", "popularity")).alias("r"))
    return latest.select("movie_id", "r.date", "r.title", "r.vote_average", "r.vote_count", "r.popularity")


def movie_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every listed film."""
    return latest_rows(_listing(spark, tables_dir))


def movie_title_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of consecutive listed days during which a film's title stayed exactly the
    same."""
    rows = first_listed_rows(_listing(spark, tables_dir), ["title"]).where(F.col("title").isNotNull())
    w = Window.partitionBy("movie_id").orderBy("date")
    changed = F.coalesce(F.lag("title").over(w) != F.col("title"), F.lit(True))
    versions = rows.select("movie_id", "date", "title", changed.cast("int").alias("chg")) \
        .withColumn("version", F.sum("chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (versions.groupBy("movie_id", "version")
            .agg(F.first("title").alias("title"), F.min("date").alias("valid_from"), F.max("date").alias("valid_to"))
            .select("movie_id", F.col("version").cast("int").alias("version"), "title", "valid_from", "valid_to"))


def top_popular_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most popular films of each day; ties by movie id. The rank filter lets Spark
    keep only the top ``k`` per day inside each task before the shuffle."""
    rows = first_listed_rows(_listing(spark, tables_dir), ["popularity"])
    rows = rows.where(F.col("popularity").isNotNull() & ~F.isnan("popularity"))
    rank = F.row_number().over(Window.partitionBy("date").orderBy(F.col("popularity").desc(), "movie_id"))
    return (rows.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("date", F.col("rank").cast("int"), "movie_id", "popularity"))


def approx_distinct_movies_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct films per day from mergeable HLL sketches (relative error well
    under 5%; exact while a day's sketch still holds every distinct id)."""
    listing = _listing(spark, tables_dir).where(F.col("movie_id").isNotNull() & F.col("date").isNotNull())
    est = F.hll_sketch_estimate(F.hll_sketch_agg("movie_id", 14))
    return listing.groupBy("date").agg(est.cast("bigint").alias("films"))


def rating_trend_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film and continuous run: its first and last rated day's rating and the least-squares
    slope of the rating against the loaded-day number, i.e. rating change per listed day.
    Ratings are the first row per film and day in load order; NULL and NaN ratings are skipped.
    The slope is NULL for runs with fewer than two rated days."""
    listing = _listing(spark, tables_dir)
    fd = numbered_film_days(listing)
    island = F.col("day_no") - F.row_number().over(Window.partitionBy("movie_id").orderBy("day_no"))
    rated = first_listed_rows(listing, ["vote_average"]).where(~F.isnan("vote_average")).select("movie_id", "date", "vote_average")
    days = fd.withColumn("island", island).join(rated, ["movie_id", "date"], "left")
    point = F.when(F.col("vote_average").isNotNull(), F.struct("date", "vote_average"))
    runs = days.groupBy("movie_id", "island").agg(
        F.min("date").alias("run_start"), F.max("date").alias("run_end"),
        F.count(F.lit(1)).cast("int").alias("days"), F.count("vote_average").cast("int").alias("rated_days"),
        F.min(point).alias("f"), F.max(point).alias("l"),
        F.regr_slope("vote_average", F.col("day_no").cast("double")).alias("slope"))
    run_no = F.row_number().over(Window.partitionBy("movie_id").orderBy("island"))
    return runs.select("movie_id", run_no.cast("int").alias("run_no"), "run_start", "run_end", "days", "rated_days",
                       F.col("f.vote_average").alias("first_rating"), F.col("l.vote_average").alias("last_rating"),
                       "slope")


def listing_position_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each film's position in each day's listing (0-based, from the first load of the day) and
    the change since its previous listed day; negative means it moved up the listing."""
    rows = first_listed_rows(_listing(spark, tables_dir), [])
    w = Window.partitionBy("movie_id").orderBy("date")
    prev = F.lag("_pos").over(w)
    return rows.select("movie_id", "date", F.col("_pos").alias("position"), prev.alias("prev_position"),
                       (F.col("_pos") - prev).alias("position_change"))


def listed_days_per_film(listing: DataFrame) -> DataFrame:
    """Per film: ``days_listed``, the number of distinct listed days."""
    return film_days(listing).groupBy("movie_id").agg(F.count(F.lit(1)).cast("int").alias("days_listed"))
