"""Documents landed again for films that are known already: their newest values, and keywords from their overviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import json as J
from marquee.operators.incremental import new_keys_only
from marquee.schemas import BRONZE_DETAILS, DETAIL_DOCS
from marquee.sources.documents import classified_files, project_details
from marquee.sources.sinks import materialize, overwrite_table
from marquee.sources.tables import load, read_or_empty, read_table

COLUMNS = BRONZE_DETAILS.names
KEYWORDS = 10
# Letters, combining marks and decimal digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def newest_documents(docs: DataFrame, *fields) -> DataFrame:
    """Per film, ``fields`` of the loadable file that landed last; of several, the one with the largest name.
    The fields are columns over the parsed ``doc`` and include ``movie_id``."""
    usable = classified_files(docs).where("reason IS NULL").select(F.struct(*fields).alias("d"), "landed_at", "file_name")
    newest = (usable.where("d.movie_id IS NOT NULL").groupBy(F.col("d.movie_id").alias("film"))
              .agg(F.max_by("d", F.struct("landed_at", "file_name")).alias("d")))
    return newest.select("d.*")


def refreshed_details(docs: DataFrame, bronze: DataFrame) -> DataFrame:
    """The newest values of the films that ``bronze`` holds, where it holds other ones or repeats the film."""
    held = bronze.where("movie_id IS NOT NULL").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first(F.struct(*COLUMNS)).alias("old"))
    newest = newest_documents(docs, *project_details(F.col("doc")))
    return newest.join(held, "movie_id").where((F.col("copies") > 1) | ~F.struct(*COLUMNS).eqNullSafe(F.col("old"))).select(*COLUMNS)


def refresh_known_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that replace those of the same films in the stored Bronze details."""
    return refreshed_details(load(spark, tables_dir, "detail_docs"), load(spark, tables_dir, "detail_history"))


def write_refreshed_details(spark: SparkSession, docs_path: str, bronze_path: str) -> DataFrame:
    """Job: replace the rows of refreshed films in Bronze details and keep all others, those without an id included.
    Returns the new rows; a rerun writes nothing. The table is rewritten from a staged copy in the
    checkpoint folder, which stays there, so that it can be restored if the write is stopped."""
    bronze = read_or_empty(spark, bronze_path, BRONZE_DETAILS)
    fresh = materialize(refreshed_details(read_table(spark, docs_path, DETAIL_DOCS), bronze))
    if not fresh.isEmpty():
        whole = materialize(new_keys_only(bronze, fresh, ["movie_id"]).unionByName(fresh))
        overwrite_table(whole, bronze_path, BRONZE_DETAILS)
    return fresh


def keywords(texts: DataFrame, top: int = KEYWORDS) -> DataFrame:
    """``texts(movie_id, overview)``, one row per film -> ``movie_id``, ``rank``, ``keyword`` and ``score``: the words that a film
    uses often and few others use at all (occurrences times the logarithm of all films over those with the word).

    Case doesn't matter. Words that all films use score 0 and are never keywords. Scores that differ by
    rounding only are equal, and the smaller word comes first."""
    words = materialize(texts.select("movie_id", F.explode(F.regexp_extract_all("overview", F.lit(WORD), F.lit(0))).alias("word"))
                        .groupBy("movie_id", F.lower("word").alias("keyword")).agg(F.count(F.lit(1)).alias("uses")))
    films = words.select("movie_id").distinct().count()
    spread = words.groupBy("keyword").agg(F.count(F.lit(1)).alias("films")).where(F.col("films") < films)
    scored = words.join(spread, "keyword").select("movie_id", "keyword", (F.col("uses") * F.log(F.lit(films) / F.col("films"))).alias("score"))
    falling = Window.partitionBy("movie_id").orderBy(F.desc("score"), "keyword")
    lower = F.coalesce(F.lag("score").over(falling) * (1 - 1e-9) > F.col("score"), F.lit(False))
    level = F.sum(F.col("lower").cast("int")).over(falling)
    ranked = F.row_number().over(Window.partitionBy("movie_id").orderBy("level", "keyword"))
    return (scored.withColumn("lower", lower).withColumn("level", level).withColumn("rank", ranked)
            .where(F.col("rank") <= top).select("movie_id", "rank", "keyword", "score"))


def film_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords of every film with a landed document, from the overview in its newest one."""
    doc = F.col("doc")
    return keywords(newest_documents(load(spark, tables_dir, "detail_docs"), J.as_long(doc, "$.id").alias("movie_id"),
                                     J.as_string(doc, "$.overview").alias("overview")))
