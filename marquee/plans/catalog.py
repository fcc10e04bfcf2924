"""Catalogue reports joining film details with the listing: time in theatres and representation
by genre, country and language; platform shares; rankings; integrity checks; companies.

Films' attributes are first reduced to distinct (movie_id, attribute) pairs and the listing to
distinct film days, so every join below works on deduplicated, narrow tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import distinct_ids, parse_date
from marquee.operators.clean import drop_null_keys
from marquee.operators.enrich import lookup
from marquee.operators.graph import connected_components, with_component_size
from marquee.operators.incremental import new_keys_only, restrict_to_keys
from marquee.operators.runs import film_days
from marquee.plans.details import platform_flags
from marquee.plans.dimensions import country_names, film_countries
from marquee.plans.history import latest_rows, listed_days_per_film
from marquee.sources.tables import load


def film_genres(details: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre_id) over all detail rows of each non-NULL film."""
    d = drop_null_keys(details, ["movie_id"])
    return (d.select("movie_id", F.explode(distinct_ids(F.col("genres"))).alias("genre_id"))
            .distinct())


def film_languages(details: DataFrame) -> DataFrame:
    """Distinct (movie_id, original_language); a NULL language is its own value."""
    return drop_null_keys(details, ["movie_id"]).select("movie_id", "original_language").distinct()


def _days_listed_by(listing: DataFrame, attrs: DataFrame, key: str) -> DataFrame:
    per_film = listed_days_per_film(listing)
    joined = attrs.join(per_film, "movie_id")
    return joined.groupBy(key).agg(F.count(F.lit(1)).alias("films"),
                                   F.avg("days_listed").alias("avg_days_listed"),
                                   F.max("days_listed").cast("int").alias("max_days_listed"))


def days_listed_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films and mean/max days listed per genre."""
    return _days_listed_by(load(spark, tables_dir, "listing_history"),
                           film_genres(load(spark, tables_dir, "detail_history")), "genre_id")


def days_listed_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films and mean/max days listed per origin country code."""
    return _days_listed_by(load(spark, tables_dir, "listing_history"),
                           film_countries(load(spark, tables_dir, "detail_history")), "country_code")


def days_listed_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films and mean/max days listed per original language."""
    return _days_listed_by(load(spark, tables_dir, "listing_history"),
                           film_languages(load(spark, tables_dir, "detail_history")), "original_language")


def genre_daily_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and genre: listed films of the genre and their share of the day's films."""
    fd = film_days(load(spark, tables_dir, "listing_history"))
    listed = fd.groupBy("date").agg(F.count(F.lit(1)).alias("listed"))
    per = fd.join(film_genres(load(spark, tables_dir, "detail_history")), "movie_id") \
        .groupBy("date", "genre_id").agg(F.count(F.lit(1)).alias("films"))
    return (per.join(listed, "date")
            .select("date", "genre_id", "films", (F.col("films") / F.col("listed")).alias("share")))


def _representation(listing: DataFrame, details: DataFrame, attrs: DataFrame, key: str) -> DataFrame:
    days = listed_days_per_film(listing)
    considered = restrict_to_keys(days, drop_null_keys(details, ["movie_id"]), ["movie_id"])
    totals = considered.agg(F.count(F.lit(1)).alias("all_films"), F.sum("days_listed").alias("all_days"))
    t = totals.select(F.struct("all_films", "all_days")).scalar()
    per = attrs.join(considered, "movie_id").groupBy(key).agg(
        F.count(F.lit(1)).alias("films"), F.sum("days_listed").cast("bigint").alias("film_days"))
    return per.withColumns({"film_share": F.col("films") / t["all_films"],
                            "day_share": F.col("film_days") / t["all_days"]})


def language_representation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of listed films and film days per original language."""
    details = load(spark, tables_dir, "detail_history")
    per = _representation(load(spark, tables_dir, "listing_history"), details, film_languages(details), "original_language")
    named = lookup(per, load(spark, tables_dir, "language_codes"), "original_language", "ISO_code", ["Language"])
    return named.select("original_language", "Language", "films", "film_days", "film_share", "day_share")


def country_representation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of listed films and film days per origin country."""
    details = load(spark, tables_dir, "detail_history")
    per = _representation(load(spark, tables_dir, "listing_history"), details, film_countries(details), "country_code")
    named = lookup(per, country_names(load(spark, tables_dir, "country_codes")), "country_code", "iso2", ["country_common"])
    return named.select("country_code", "country_common", "films", "film_days", "film_share", "day_share")


def platform_share_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: film rows, rows on a known streaming platform and their share."""
    flags = platform_flags(load(spark, tables_dir, "detail_history"))
    per = flags.select(F.explode(distinct_ids(F.col("genres"))).alias("genre_id"), "available_on_platform")
    g = per.groupBy("genre_id").agg(F.count(F.lit(1)).alias("films"),
                                    F.count_if("available_on_platform").alias("on_platform"))
    return g.withColumn("share", F.col("on_platform") / F.col("films"))


def top_rated_per_genre(spark: SparkSession, tables_dir: str, k: int = 10, min_votes: int = 100) -> DataFrame:
    """The ``k`` best-rated films of each genre by their latest listed rating, among films with at
    least ``min_votes`` votes."""
    latest = latest_rows(load(spark, tables_dir, "listing_history"))
    ok = latest.where((F.col("vote_count") >= min_votes) & F.col("vote_average").isNotNull() & ~F.isnan("vote_average"))
    ranked = ok.join(film_genres(load(spark, tables_dir, "detail_history")), "movie_id")
    rank = F.row_number().over(Window.partitionBy("genre_id").orderBy(
        F.col("vote_average").desc(), F.col("vote_count").desc(), "movie_id"))
    return (ranked.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("genre_id", F.col("rank").cast("int"), "movie_id", "vote_average", "vote_count"))


def budget_runtime_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: film rows and the mean budget and runtime over known (positive) values."""
    d = drop_null_keys(load(spark, tables_dir, "detail_history"), ["movie_id"])
    per = d.select(F.explode(distinct_ids(F.col("genres"))).alias("genre_id"), "budget", "runtime")
    return per.groupBy("genre_id").agg(
        F.count(F.lit(1)).alias("films"),
        F.avg(F.when(F.col("budget") > 0, F.col("budget"))).alias("avg_budget"),
        F.avg(F.when(F.col("runtime") > 0, F.col("runtime"))).alias("avg_runtime"))


def release_dates(details: DataFrame) -> DataFrame:
    """Per film, the earliest release date that is a valid ``yyyy-MM-dd`` calendar date."""
    d = drop_null_keys(details, ["movie_id"])
    return (d.select("movie_id", parse_date(F.col("release_date")).alias("release_date"))
            .where(F.col("release_date").isNotNull()).groupBy("movie_id").agg(F.min("release_date").alias("release_date")))


def days_listed_by_release_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonality of time in theatres: per release month (1-12) of listed films with a valid
    release date, the number of films and the mean and largest number of days listed."""
    months = release_dates(load(spark, tables_dir, "detail_history")).select(
        "movie_id", F.month("release_date").alias("release_month"))
    return _days_listed_by(load(spark, tables_dir, "listing_history"), months, "release_month")


def release_to_listing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each film's earliest valid release date to its first listed day."""
    released = release_dates(load(spark, tables_dir, "detail_history"))
    first = (film_days(load(spark, tables_dir, "listing_history"))
             .groupBy("movie_id").agg(F.min("date").alias("first_date")))
    j = released.join(first, "movie_id")
    return j.select("movie_id", "release_date", "first_date",
                    F.datediff(F.to_date("first_date"), F.col("release_date")).cast("int").alias("lag_days"))


def _genre_elements(details: DataFrame, require_film: bool) -> DataFrame:
    d = drop_null_keys(details, ["movie_id"]) if require_film else details
    e = d.select("movie_id", F.explode("genres").alias("g")).where(F.col("g").isNotNull() & F.col("g.id").isNotNull())
    return e.select("movie_id", F.col("g.id").alias("genre_id"), F.col("g.name").alias("name"))


def genre_integrity_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre ids used by films that the genre dimension lacks."""
    el = _genre_elements(load(spark, tables_dir, "detail_history"), require_film=True)
    orphans = new_keys_only(el, load(spark, tables_dir, "genre_names"), ["genre_id"])
    return orphans.groupBy("genre_id").agg(F.count_distinct("movie_id").alias("films"), F.min("name").alias("sample_name"))


def genre_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre ids carrying two or more distinct names across details and the dimension."""
    dim = load(spark, tables_dir, "genre_names").select("genre_id", F.col("genre_name").alias("name"))
    el = _genre_elements(load(spark, tables_dir, "detail_history"), require_film=False) \
        .where(F.col("name").isNotNull()).select("genre_id", "name")
    pairs = el.unionByName(dim).distinct()
    names = pairs.groupBy("genre_id").agg(F.array_sort(F.collect_list("name")).alias("names"))
    conflicts = names.where(F.size("names") >= 2)
    in_dim = dim.select("genre_id").distinct().withColumn("in_dimension", F.lit(True))
    return (conflicts.join(in_dim, "genre_id", "left")
            .select("genre_id", "names", F.coalesce("in_dimension", F.lit(False)).alias("in_dimension")))


def genre_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many films hold each unordered pair of different genres.

    Films are first grouped by their sorted genre set, so the pairs of a set are emitted once
    per distinct set (weighted by its number of films) instead of once per film.
    """
    fg = film_genres(load(spark, tables_dir, "detail_history"))
    sets = fg.groupBy("movie_id").agg(F.array_sort(F.collect_list("genre_id")).alias("gs"))
    weighted = sets.where(F.size("gs") >= 2).groupBy("gs").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.flatten(F.transform("gs", lambda a, i: F.transform(
        F.slice("gs", i + 2, F.size("gs")), lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    exploded = weighted.select(F.explode(pairs).alias("p"), "n")
    return exploded.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b")) \
        .agg(F.sum("n").cast("bigint").alias("films"))


def _company_edges(details: DataFrame) -> DataFrame:
    d = drop_null_keys(details, ["movie_id"])
    e = d.select("movie_id", F.explode("production_companies").alias("c"))
    return e.where(F.col("c").isNotNull() & F.col("c.id").isNotNull()) \
        .select("movie_id", F.col("c.id").alias("company_id"), F.col("c.name").alias("name"))


def company_movie_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production companies with their number of films and a name."""
    e = _company_edges(load(spark, tables_dir, "detail_history"))
    return e.groupBy("company_id").agg(F.min("name").alias("name"), F.count_distinct("movie_id").alias("films"))


def company_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of films linked through shared production companies."""
    details = load(spark, tables_dir, "detail_history")
    films = drop_null_keys(details, ["movie_id"]).select(F.col("movie_id").alias("item"))
    edges = _company_edges(details).select(F.col("movie_id").alias("item"), F.col("company_id").alias("attr"))
    labels = with_component_size(connected_components(films, edges))
    return labels.select(F.col("item").alias("movie_id"), "component", F.col("size").cast("bigint"))


def unmatched_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin country codes the country lookup cannot name, with their number of films."""
    fc = film_countries(load(spark, tables_dir, "detail_history"))
    un = new_keys_only(fc, load(spark, tables_dir, "country_codes"), ["country_code"], seen_keys=["iso2"])
    return un.groupBy("country_code").agg(F.count_distinct("movie_id").alias("films"))


def unmatched_language_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original language codes the language lookup cannot name, with their number of films."""
    d = drop_null_keys(load(spark, tables_dir, "detail_history"), ["movie_id", "original_language"])
    un = new_keys_only(d, load(spark, tables_dir, "language_codes"), ["original_language"], seen_keys=["ISO_code"])
    return un.groupBy("original_language").agg(F.count_distinct("movie_id").alias("films"))


def listed_without_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed films without Bronze details: the detail-fetching backlog."""
    listing = load(spark, tables_dir, "listing_history").where(F.col("movie_id").isNotNull())
    films = listing.groupBy("movie_id").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                                            F.count_distinct("date").cast("int").alias("days_listed"))
    return new_keys_only(films, load(spark, tables_dir, "detail_history"), ["movie_id"])


def details_never_listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films with Bronze details that never appear in the Bronze listing."""
    ids = drop_null_keys(load(spark, tables_dir, "detail_history"), ["movie_id"]).select("movie_id").distinct()
    return new_keys_only(ids, load(spark, tables_dir, "listing_history").select("movie_id").distinct(), ["movie_id"])
