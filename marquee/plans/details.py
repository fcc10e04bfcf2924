"""Silver details: clean and enrich Bronze details of films not yet in Silver, insert them, and
keep the id ledger of films that reached Silver.

Imputation precedes parsing: a NULL release date becomes 1900-01-01, while an empty or invalid
date parses to NULL. Homepages that are NULL or empty become 'unknown'; the platform flag is an
unanchored, case-insensitive keyword match on the homepage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import (UNTITLED, array_to_text, blank_to_default, keyword_flag,
                                       parse_midnight, pluck)
from marquee.operators.clean import conform, drop_null_keys, impute
from marquee.operators.incremental import new_keys_only, union_keys
from marquee.schemas import BRONZE_DETAILS, ID_LEDGER, SILVER_DETAILS
from marquee.sources.sinks import insert_missing, materialize, overwrite_table
from marquee.sources.tables import load, read_or_empty, read_table

# Defaults for NULL values of Silver details.
DETAIL_DEFAULTS = {"title": UNTITLED, "runtime": 0, "budget": 0, "imdb_id": "unknown",
                   "original_language": "unknown", "release_date": "1900-01-01"}


def enrich_details(bronze: DataFrame) -> DataFrame:
    """Bronze detail rows -> Silver detail rows (declared schema), one per input row."""
    d = impute(bronze, DETAIL_DEFAULTS).withColumn("homepage", blank_to_default(F.col("homepage")))
    out = d.select(
        "movie_id", "title", F.col("runtime").cast("int").alias("runtime"), "budget", "imdb_id", "homepage",
        "original_language", parse_midnight(F.col("release_date")).alias("release_date"),
        pluck(F.col("genres")).alias("genre_ids"),
        array_to_text(F.col("origin_countries")).alias("origin_countries"),
        keyword_flag(F.col("homepage")).alias("available_on_platform"))
    return conform(out, SILVER_DETAILS)


def new_silver_details(bronze: DataFrame, ledger: DataFrame) -> DataFrame:
    """Silver rows for Bronze rows with a non-NULL id not in the ledger; a repeated id gives
    repeated rows."""
    fresh = new_keys_only(drop_null_keys(bronze, ["movie_id"]), ledger, ["movie_id"])
    return enrich_details(fresh)


def build_silver_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows the next run would insert, from the stored Bronze details and ledger."""
    return new_silver_details(load(spark, tables_dir, "detail_history"), load(spark, tables_dir, "id_ledger"))


def write_silver_details(spark: SparkSession, bronze_path: str, silver_path: str, ledger_path: str) -> DataFrame:
    """Job: insert new films into Silver details (insert-only merge on movie_id), then add
    every id that Silver holds and the ledger lacks to the ledger. This includes ids whose run stopped
    between the two writes. Writes nothing when no id is new. Returns the inserted rows."""
    bronze = read_table(spark, bronze_path, BRONZE_DETAILS)
    ledger = read_or_empty(spark, ledger_path, ID_LEDGER)
    inserted = insert_missing(new_silver_details(bronze, ledger), silver_path, ["movie_id"], SILVER_DETAILS)
    silver = drop_null_keys(read_or_empty(spark, silver_path, SILVER_DETAILS), ["movie_id"])
    if not new_keys_only(silver, ledger, ["movie_id"]).isEmpty():
        write_healed_ledger(spark, silver_path, ledger_path)
    return inserted


def healed_ledger(ledger: DataFrame, silver_ids: DataFrame) -> DataFrame:
    """The ledger united with every id Silver holds, each once."""
    return union_keys(ledger.select("movie_id"), silver_ids.where(F.col("movie_id").isNotNull()).select("movie_id"))


def heal_id_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rebuilt after a stop between the Silver write and the ledger write. Silver is
    taken as every non-NULL Bronze id (what a run with an empty ledger inserts)."""
    return healed_ledger(load(spark, tables_dir, "id_ledger"), load(spark, tables_dir, "detail_history"))


def write_healed_ledger(spark: SparkSession, silver_path: str, ledger_path: str) -> DataFrame:
    """Job: materialise the healed ledger, then overwrite the old one. Running it twice gives
    the same ledger."""
    ledger = read_or_empty(spark, ledger_path, ID_LEDGER)
    silver = read_or_empty(spark, silver_path, SILVER_DETAILS)
    new_ledger = materialize(healed_ledger(ledger, silver))
    overwrite_table(new_ledger, ledger_path, ID_LEDGER)
    return new_ledger


def platform_flags(bronze: DataFrame) -> DataFrame:
    """``movie_id``, Bronze ``genres`` and the platform flag of every row with a non-NULL id."""
    d = drop_null_keys(bronze, ["movie_id"])
    return d.select("movie_id", "genres", keyword_flag(blank_to_default(F.col("homepage"))).alias("available_on_platform"))


def silver_details_platform_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of films on and off a known streaming platform."""
    flags = platform_flags(load(spark, tables_dir, "detail_history"))
    return flags.groupBy("available_on_platform").agg(F.count(F.lit(1)).alias("count"))
