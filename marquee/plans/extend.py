"""Carry stored results forward to newly loaded listing days, writing only what those days change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.clean import conform
from marquee.operators.incremental import new_keys_only, restrict_to_keys
from marquee.operators.quantiles import exact_quantile_values
from marquee.plans.history import rating_changes
from marquee.plans.listing import clean_listing, label
from marquee.schemas import RATING_CHANGES, RATING_COUNTS, SILVER_LISTING
from marquee.sources.sinks import add_partitions, materialize, upsert
from marquee.sources.tables import read_or_empty

KEYS = ["movie_id", "date"]


def changed_rows(updated: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``updated`` that ``stored`` lacks (``action`` insert) or holds with another value (update)."""
    rest = [c for c in updated.columns if c not in keys]
    old = stored.select(*keys, F.struct(*rest).alias("__old"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__old.{c}")) for c in rest])
    return (updated.join(old, keys, "left").where(F.col("__old").isNull() | ~same)
            .select(*updated.columns, F.when(F.col("__old").isNull(), "insert").otherwise("update").alias("action")))


def extend_rating_changes(listing: DataFrame, fresh: DataFrame, history_path: str) -> DataFrame:
    """Job: bring the stored rating changes up to date after the rows ``fresh`` were added to ``listing``, which
    holds them already. A day loaded late also corrects its films' rows on their next listed day. Only films
    of ``fresh`` are looked at again, so after a lost run the same rows can be given again. Returns what was
    written, with its ``action``; a rerun writes nothing."""
    films = fresh.select("movie_id").distinct()
    stored = read_or_empty(listing.sparkSession, history_path, RATING_CHANGES)
    updated = conform(rating_changes(restrict_to_keys(listing, films, ["movie_id"])), RATING_CHANGES)
    changes = materialize(changed_rows(updated, restrict_to_keys(stored, films, ["movie_id"]), KEYS))
    if not changes.isEmpty():
        upsert(changes, history_path, KEYS, RATING_CHANGES)
    return changes


def count_ratings(silver: DataFrame) -> DataFrame:
    """Silver rows per day and rating."""
    return silver.groupBy("date", "vote_average").agg(F.count(F.lit(1)).alias("rows"))


def extend_silver_listing(spark: SparkSession, fresh: DataFrame, silver_path: str, counts_path: str) -> DataFrame:
    """Job: add the Bronze rows ``fresh`` of days that the Silver listing lacks, and give a new category to the
    stored rows that the moved quartiles relabel. Days already in Silver are left out of ``fresh``.

    The quartiles come from the stored counts per day and rating, so no stored row is cleaned or ranked again;
    Silver is scanned for its rating and category columns only. Days without counts, as after a stop, are counted
    from Silver first. Returns what was written, with its ``action``; a rerun writes nothing."""
    silver, counts = read_or_empty(spark, silver_path, SILVER_LISTING), read_or_empty(spark, counts_path, RATING_COUNTS)
    days = silver.select("date").distinct()
    clean = materialize(clean_listing(new_keys_only(fresh, days, ["date"])))
    uncounted = new_keys_only(silver.select("date", "vote_average").union(clean.select("date", "vote_average")),
                              counts.select("date").distinct(), ["date"])
    added = materialize(count_ratings(uncounted))
    edges, _ = exact_quantile_values(materialize(counts.unionByName(added).groupBy("vote_average").agg(F.sum("rows").alias("rows"))),
                                     "vote_average", weight="rows")
    if edges[0] is None:
        return spark.createDataFrame([], SILVER_LISTING).withColumn("action", F.lit("insert"))
    inserts = conform(clean.withColumn("rating_category", label(edges)), SILVER_LISTING).withColumn("action", F.lit("insert"))
    moved = silver.where(label(edges) != F.col("rating_category"))
    updates = moved.withColumn("rating_category", label(edges)).withColumn("action", F.lit("update"))
    changes = materialize(inserts.unionByName(updates))
    if not changes.isEmpty():
        upsert(changes, silver_path, KEYS, SILVER_LISTING)
    if not added.isEmpty():
        add_partitions(added, counts_path, RATING_COUNTS)
    return changes
