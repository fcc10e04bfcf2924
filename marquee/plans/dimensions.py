"""Dimension tables refreshed from the details of films in the ledger.

The country and language dimensions carry ``movie_id`` but are merged on the code alone, so a
code gets one row per film of the batch that first brings it and none afterwards. NULL codes
match NULL codes, so a rerun inserts nothing. Lookups match codes exactly (case-sensitive, and
the text 'NA' is a code like any other). The bridge and the language dimension below are the
corrected, complete forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.clean import drop_null_keys
from marquee.operators.enrich import explode_keep_empty, explode_structs, lookup
from marquee.operators.incremental import new_keys_only, restrict_to_keys
from marquee.schemas import (BRONZE_DETAILS, COUNTRY_CODES, DIM_COUNTRIES, DIM_GENRES, DIM_LANGUAGES,
                             GENRE_NAMES, ID_LEDGER, LANGUAGE_CODES, MOVIE_COUNTRY_BRIDGE)
from marquee.sources.sinks import insert_missing
from marquee.sources.tables import load, read_or_empty, read_table


def ledger_films(bronze: DataFrame, ledger: DataFrame) -> DataFrame:
    """Bronze detail rows of films in the ledger."""
    return restrict_to_keys(bronze, ledger, ["movie_id"])


def country_rows(films: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct (movie_id, code, name): one per origin country, an empty list giving a NULL
    code; names from the lookup, a code listed twice giving a row per name."""
    exploded = explode_keep_empty(films.select("movie_id", "origin_countries"), "origin_countries", "code")
    named = lookup(exploded.select("movie_id", "code"), countries, "code", "iso2", ["country_common"])
    return named.select("movie_id", F.col("code").alias("origin_countries"), "country_common").distinct()


def language_rows(films: DataFrame, languages: DataFrame) -> DataFrame:
    """Distinct (movie_id, original_language as stored, Language)."""
    named = lookup(films.select("movie_id", "original_language"), languages, "original_language", "ISO_code", ["Language"])
    return named.select("movie_id", "original_language", "Language").distinct()


def genre_rows(films: DataFrame) -> DataFrame:
    """Distinct (genre_id, genre_name) of non-NULL genre elements with id and name."""
    g = explode_structs(films, "genres", {"id": "genre_id", "name": "genre_name"})
    return drop_null_keys(g, ["genre_id", "genre_name"]).distinct()


def refresh_dim_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a first refresh inserts into an empty country dimension keyed on the code."""
    films = ledger_films(load(spark, tables_dir, "detail_history"), load(spark, tables_dir, "id_ledger"))
    return country_rows(films, load(spark, tables_dir, "country_codes"))


def refresh_dim_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a first refresh inserts into an empty language dimension keyed on the code."""
    films = ledger_films(load(spark, tables_dir, "detail_history"), load(spark, tables_dir, "id_ledger"))
    return language_rows(films, load(spark, tables_dir, "language_codes"))


def refresh_dim_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres of ledger films whose id the stored genre dimension does not hold."""
    films = ledger_films(load(spark, tables_dir, "detail_history"), load(spark, tables_dir, "id_ledger"))
    return new_keys_only(genre_rows(films), load(spark, tables_dir, "genre_names"), ["genre_id"], null_safe=True)


def write_dimensions(spark: SparkSession, bronze_path: str, ledger_path: str, countries_path: str,
                     languages_path: str, dim_countries_path: str, dim_languages_path: str,
                     dim_genres_path: str) -> dict[str, DataFrame]:
    """Job: one semi join feeds three insert-only merges (countries and languages keyed on the
    code, genres on the id). Returns the inserted rows of each."""
    films = ledger_films(read_table(spark, bronze_path, BRONZE_DETAILS), read_or_empty(spark, ledger_path, ID_LEDGER))
    countries = read_table(spark, countries_path, COUNTRY_CODES)
    languages = read_table(spark, languages_path, LANGUAGE_CODES)
    return {
        "dim_countries": insert_missing(country_rows(films, countries), dim_countries_path,
                                        ["origin_countries"], DIM_COUNTRIES),
        "dim_languages": insert_missing(language_rows(films, languages), dim_languages_path,
                                        ["original_language"], DIM_LANGUAGES),
        "dim_genres": insert_missing(genre_rows(films), dim_genres_path, ["genre_id"], DIM_GENRES),
    }


def country_names(countries: DataFrame) -> DataFrame:
    """One name per code: the smallest by code point order when a code is listed twice."""
    return countries.groupBy("iso2").agg(F.min("country_common").alias("country_common"))


def film_countries(bronze: DataFrame) -> DataFrame:
    """Distinct (movie_id, country_code) of non-NULL ids and codes."""
    d = drop_null_keys(bronze, ["movie_id"])
    return (d.select("movie_id", F.explode("origin_countries").alias("country_code"))
            .where(F.col("country_code").isNotNull()).distinct())


def movie_country_bridge_rows(bronze: DataFrame, countries: DataFrame) -> DataFrame:
    return lookup(film_countries(bronze), country_names(countries), "country_code", "iso2", ["country_common"])


def movie_country_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete film-to-country bridge keyed on (movie_id, country_code)."""
    return movie_country_bridge_rows(load(spark, tables_dir, "detail_history"), load(spark, tables_dir, "country_codes"))


def write_movie_country_bridge(spark: SparkSession, bronze_path: str, countries_path: str, bridge_path: str) -> DataFrame:
    """Job: insert-only merge keyed on film and code; a rerun inserts nothing."""
    rows = movie_country_bridge_rows(read_table(spark, bronze_path, BRONZE_DETAILS),
                                     read_table(spark, countries_path, COUNTRY_CODES))
    return insert_missing(rows, bridge_path, ["movie_id", "country_code"], MOVIE_COUNTRY_BRIDGE)


def language_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per language code used by films, with its name and number of films."""
    d = drop_null_keys(load(spark, tables_dir, "detail_history"), ["movie_id", "original_language"])
    per_code = d.groupBy("original_language").agg(F.count_distinct("movie_id").alias("films"))
    named = lookup(per_code, load(spark, tables_dir, "language_codes"), "original_language", "ISO_code", ["Language"])
    return named.select("original_language", "Language", "films")


def existing_genres(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, GENRE_NAMES)
