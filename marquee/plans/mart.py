"""The film mart: one analysis-ready row per listed film, stored in buckets by film."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import blank_to_default, distinct_ids, keyword_flag
from marquee.operators.clean import conform, drop_null_keys
from marquee.operators.enrich import lookup
from marquee.plans.dimensions import country_names, film_countries
from marquee.plans.history import time_listed
from marquee.plans.listing import silver_listing
from marquee.schemas import FILM_MART
from marquee.sources.tables import load

LATEST = ["title", "vote_average", "vote_count", "popularity", "rating_category"]


def film_details(details: DataFrame, countries: DataFrame, languages: DataFrame) -> DataFrame:
    """One row per film over all its detail rows: the largest runtime and budget (unknown counts as 0), its
    language (the last by code point; ``unknown`` without one), genres and named countries."""
    d = drop_null_keys(details, ["movie_id"])
    per_film = d.groupBy("movie_id").agg(
        F.max(F.coalesce("runtime", F.lit(0))).alias("runtime"), F.max(F.coalesce("budget", F.lit(0))).alias("budget"),
        F.coalesce(F.max("original_language"), F.lit("unknown")).alias("original_language"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(distinct_ids(F.col("genres")))))).alias("genre_ids"),
        F.bool_or(keyword_flag(blank_to_default(F.col("homepage")))).alias("available_on_platform"))
    named = lookup(film_countries(d), country_names(countries), "country_code", "iso2", ["country_common"])
    names = named.groupBy("movie_id").agg(F.array_sort(F.collect_set("country_common")).alias("countries"))
    spoken = lookup(per_film, languages, "original_language", "ISO_code", ["Language"]).withColumnRenamed("Language", "language")
    return spoken.join(names, "movie_id", "left")


def film_mart(listing: DataFrame, details: DataFrame, countries: DataFrame, languages: DataFrame) -> DataFrame:
    """Every listed film with its latest Silver row, its time in theatres and its details, which are NULL or
    empty for a film without any."""
    latest = (silver_listing(listing).groupBy("movie_id").agg(F.max(F.struct("date", *LATEST)).alias("r"))
              .select("movie_id", *[F.col(f"r.{c}") for c in LATEST]))
    mart = latest.join(time_listed(listing), "movie_id").join(film_details(details, countries, languages), "movie_id", "left")
    empty = {c: F.coalesce(c, F.array().cast(FILM_MART[c].dataType)) for c in ("genre_ids", "countries")}
    return conform(mart.withColumns(empty), FILM_MART)


def build_film_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart over the stored tables."""
    return film_mart(*[load(spark, tables_dir, t) for t in ("listing_history", "detail_history", "country_codes", "language_codes")])


def write_film_mart(mart: DataFrame, table: str, path: str, buckets: int = 64) -> None:
    """Job: replace the catalog table ``table``, stored at ``path``, in ``buckets`` buckets by film. Tables with as
    many buckets are joined on the film without a shuffle."""
    (conform(mart, FILM_MART).repartition(buckets, "movie_id").write.mode("overwrite").option("path", path)
     .bucketBy(buckets, "movie_id").sortBy("movie_id").saveAsTable(table))
