"""Silver listing: one row per film and day, labelled by global rating quartile, and the reports
derived from the same cleaned history.

Cleaning drops rows without ``movie_id`` or ``date``, keeps per (movie_id, date) the row first
in load order (smallest ``_load_id``, then ``_pos``) and fills NULL or NaN values with defaults.
The quartiles span all days, so a new day can relabel old rows; the Silver table is therefore
rebuilt in full from Bronze on every run. Labels are right-closed: up to q1 ``Mala``, up to q2
``Regular``, up to q3 ``Buena``, above ``Excelente``; with equal quartiles the lowest label wins.

Plan shape: one shuffle on (movie_id, date) with map-side combining; the cleaned rows are
checkpointed to the shared checkpoint folder (cutting lineage, so a lost executor never forces
the dedup to rerun); the quartiles come from a few bounded passes over that checkpoint; and
the labels are a projection with the three edges as literals, with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import RATING_LABELS, UNTITLED, bucket_label
from marquee.operators.as_of import quantiles_as_of
from marquee.operators.clean import conform, drop_null_keys, first_per_key, impute
from marquee.operators.quality import last_rows
from marquee.operators.quantiles import (QUARTILE_NAMES, approx_quantiles, exact_quantile_values,
                                         grouped_exact_quantiles)
from marquee.schemas import BRONZE_LISTING, SILVER_LISTING
from marquee.sources.sinks import materialize, overwrite_table
from marquee.sources.tables import load, read_table

KEYS = ["movie_id", "date"]
LOAD_ORDER = ["_load_id", "_pos"]
# Defaults for NULL (and NaN) values of the Silver listing.
SILVER_DEFAULTS = {"title": UNTITLED, "vote_average": 0.0, "vote_count": 0, "popularity": 0.0}


def first_listed_rows(bronze: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per (movie_id, date), both non-NULL, the Bronze row first in load order, values as
    stored. Passing only the ``columns`` a report needs keeps the scan narrow: the packed
    struct of the dedup would otherwise make every column look used."""
    if columns is not None:
        bronze = bronze.select(*KEYS, *LOAD_ORDER, *[c for c in columns if c not in KEYS + LOAD_ORDER])
    return first_per_key(drop_null_keys(bronze, KEYS), KEYS, LOAD_ORDER)


def clean_listing(bronze: DataFrame, defaults: dict | None = None, columns: list[str] | None = None) -> DataFrame:
    """First rows per film and day with NULL/NaN values replaced by the Silver defaults; with
    ``columns``, only those value columns are carried."""
    rows = first_listed_rows(bronze, columns)
    fill = {c: v for c, v in (defaults or SILVER_DEFAULTS).items() if c in rows.columns}
    return impute(rows, fill)


def staged_listing(bronze: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The cleaned rows, staged by so many tasks that the share of one doesn't grow with the history."""
    return materialize(clean_listing(bronze, columns=columns), bronze.count())


def quartile_edges(clean: DataFrame, value: str = "vote_average", approximate: bool = False) -> tuple[list, int]:
    """``([q1, q2, q3], n)`` over all cleaned rows: exact, or approximate (actual values within a
    rank error of about n/10000)."""
    if approximate:
        row = approx_quantiles(clean, value).first()
        return [row[c] for c in QUARTILE_NAMES], int(row["n"])
    return exact_quantile_values(clean, value)


def label(edges: list, value: str = "vote_average", labels: list[str] = RATING_LABELS) -> Column:
    """Rating category from the three quartile edges."""
    return bucket_label(F.col(value), [F.lit(e).cast("double") for e in edges], labels)


def silver_listing(bronze: DataFrame, approximate: bool = False) -> DataFrame:
    """The Silver listing rows (declared schema) built from all Bronze rows."""
    clean = staged_listing(bronze)
    edges, _ = quartile_edges(clean, approximate=approximate)
    return conform(clean.withColumn("rating_category", label(edges)), SILVER_LISTING)


def write_silver_listing(spark: SparkSession, bronze_path: str, silver_path: str,
                         approximate: bool = False) -> int:
    """Job: rebuild the Silver listing from Bronze and overwrite the whole table, partitioned
    by date, under the declared schema. Returns the number of rows written."""
    bronze = read_table(spark, bronze_path, BRONZE_LISTING)
    silver = silver_listing(bronze, approximate)
    overwrite_table(silver, silver_path, SILVER_LISTING, partition_by=["date"])
    return silver.count()


def build_silver_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver listing over the stored Bronze listing."""
    return silver_listing(load(spark, tables_dir, "listing_history"))


def approx_silver_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver listing labelled by approximate quartiles (rank error about n/10000), for
    histories too large to rank exactly in reasonable time."""
    return silver_listing(load(spark, tables_dir, "listing_history"), approximate=True)


def _quartile_row(spark: SparkSession, tables_dir: str, approximate: bool) -> DataFrame:
    clean = staged_listing(load(spark, tables_dir, "listing_history"), ["vote_average"])
    edges, n = quartile_edges(clean, approximate=approximate)
    return spark.createDataFrame([(*edges, n)], "q1 double, q2 double, q3 double, n bigint")


def vote_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles of the cleaned ratings: ``q1, q2, q3, n``."""
    return _quartile_row(spark, tables_dir, approximate=False)


def approx_vote_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles (actual ratings within a small rank error) and the exact ``n``."""
    return _quartile_row(spark, tables_dir, approximate=True)


def daily_vote_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing day, ``n`` films and the interpolated rating quartiles of that day alone."""
    clean = clean_listing(load(spark, tables_dir, "listing_history"), columns=["vote_average"])
    q = grouped_exact_quantiles(clean, ["date"], "vote_average")
    return q.select("date", F.col("n").cast("bigint"), "q1", "q2", "q3")


def categories_as_of(bronze: DataFrame) -> DataFrame:
    """The cleaned ratings with the category each had on its own day, by the quartiles of all days up to it. Later
    days never change it, so models can train on it without seeing the future."""
    clean = staged_listing(bronze, ["vote_average"])
    edges = quantiles_as_of(clean, "date", "vote_average")
    category = bucket_label(F.col("vote_average"), [F.col(q) for q in QUARTILE_NAMES], RATING_LABELS)
    return clean.join(edges, "date").select(*KEYS, "vote_average", category.alias("rating_category"))


def rating_category_as_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories without look-ahead over the stored listing."""
    return categories_as_of(load(spark, tables_dir, "listing_history"))


def relabelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before the newest loaded day whose category changes once that day is added."""
    bronze = load(spark, tables_dir, "listing_history")
    clean = staged_listing(bronze, ["vote_average"])
    newest = bronze.agg(F.max("date")).first()[0]
    before = clean.where(F.col("date") < F.lit(newest))
    out = before.select("movie_id", "date", label(quartile_edges(before)[0]).alias("before"),
                        label(quartile_edges(clean)[0]).alias("after"))
    return out.where(F.col("before") != F.col("after"))


def rating_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``movie_id``, ``date`` and ``rating_category`` of the Silver listing, without its other columns."""
    clean = staged_listing(load(spark, tables_dir, "listing_history"), ["vote_average"])
    return clean.select(*KEYS, label(quartile_edges(clean)[0]).alias("rating_category"))


def silver_listing_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of Silver rows per rating category."""
    silver = rating_categories(spark, tables_dir)
    return silver.groupBy("rating_category").agg(F.count(F.lit(1)).alias("count"))


def silver_listing_last_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last five Silver rows by date, then film."""
    return last_rows(build_silver_listing(spark, tables_dir), ["date", "movie_id"], 5)


def rating_category_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a film's category on one listed day is followed by each category on its next
    listed day, whatever the gap."""
    silver = rating_categories(spark, tables_dir)
    nxt = F.lead("rating_category").over(Window.partitionBy("movie_id").orderBy("date"))
    pairs = silver.select(F.col("rating_category").alias("from_category"), nxt.alias("to_category"))
    return (pairs.where(F.col("to_category").isNotNull())
            .groupBy("from_category", "to_category").agg(F.count(F.lit(1)).alias("transitions")))
