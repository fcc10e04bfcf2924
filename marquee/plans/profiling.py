"""Inspection reports over the Bronze tables: column types and nulls, duplicates, date range
and samples. Each is a single aggregation pass or a distributed top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import quality as Q
from marquee.sources.tables import load


def listing_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and null count of every Bronze listing column."""
    return Q.column_profile(load(spark, tables_dir, "listing_history"))


def listing_null_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze listing columns with at least one null, with their null counts."""
    return Q.column_profile(load(spark, tables_dir, "listing_history"), only_with_nulls=True).select("column_name", "null_count")


def listing_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, distinct and surplus identical rows of the Bronze listing."""
    return Q.duplicate_count(load(spark, tables_dir, "listing_history"))


def listing_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows, distinct (movie_id, date) keys and surplus rows."""
    return Q.duplicate_count(load(spark, tables_dir, "listing_history"), ["movie_id", "date"],
                             ("total_rows", "distinct_keys", "duplicate_keys"))


def listing_duplicate_key_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(movie_id, date) keys listed more than once, with their row counts."""
    return Q.duplicate_key_groups(load(spark, tables_dir, "listing_history"), ["movie_id", "date"])


def listing_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oldest and newest listing day and the number of distinct days."""
    return Q.column_range(load(spark, tables_dir, "listing_history"), "date")


def listing_first_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five Bronze listing rows in load order."""
    return Q.first_rows(load(spark, tables_dir, "listing_history"), ["_load_id", "_pos"], 5)


def details_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and null count of every Bronze details column."""
    return Q.column_profile(load(spark, tables_dir, "detail_history"))


def details_rows_with_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze details rows with a null top-level column."""
    return Q.rows_with_nulls(load(spark, tables_dir, "detail_history"))


def details_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows, distinct ids (all nulls one value) and surplus rows of Bronze details."""
    return Q.duplicate_count(load(spark, tables_dir, "detail_history"), ["movie_id"],
                             ("total_rows", "distinct_ids", "duplicate_ids"))
