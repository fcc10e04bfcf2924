"""Ingest: raw listing pages -> daily snapshots -> Bronze listing; detail worklist; landed
detail documents -> Bronze details.

A day whose kept elements include one lacking a required key (id, title, vote_average,
vote_count, popularity) fails as a whole: it loads nothing and is reported. A day already in
Bronze is never loaded again, so loads are safe to rerun and resume.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import key_from_filename
from marquee.operators.incremental import new_keys_only
from marquee.schemas import (BRONZE_DETAILS, BRONZE_LISTING, DETAIL_DOCS, DETAIL_REJECTS, FETCH_LOG,
                             LISTING_PAGES, LISTING_SNAPSHOT)
from marquee.sources import documents as D
from marquee.sources import pages as P
from marquee.sources.fetch import Retries, fetch_by_key, land_raw, successful
from marquee.sources.sinks import add_partitions, append_snapshot, discard, insert_missing, materialize
from marquee.sources.tables import load, read_or_empty, read_table


def next_load_id(bronze: DataFrame) -> Column:
    """A load id larger than any in ``bronze`` (1 for an empty table), as a scalar subquery."""
    return bronze.agg(F.coalesce(F.max("_load_id"), F.lit(0)) + F.lit(1)).scalar()


def land_listing_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day's ordered snapshot of listing elements."""
    return P.flatten_pages(load(spark, tables_dir, "listing_pages"))


def write_listing_snapshots(spark: SparkSession, pages_path: str, landed_path: str) -> DataFrame:
    """Job: land each day's snapshot once; a day already landed is never replaced. Failed
    statuses stay in the page table, so a day can be refetched. Returns the landed rows."""
    pages = read_table(spark, pages_path, LISTING_PAGES)
    landed = read_or_empty(spark, landed_path, LISTING_SNAPSHOT)
    fresh = materialize(land_raw(P.flatten_pages(pages), landed.select("date").distinct(), "date"))
    append_snapshot(fresh, landed_path, LISTING_SNAPSHOT)
    return fresh


def load_bronze_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows of every loadable day of the page table, as one new load."""
    pages = load(spark, tables_dir, "listing_pages")
    return P.bronze_listing_rows(pages, next_load_id(load(spark, tables_dir, "listing_history")))


def write_bronze_listing(spark: SparkSession, pages_path: str, bronze_path: str,
                         dates: list[str] | None = None) -> BackfillResult:
    """Job: append the listing of ``dates`` (default: the newest day of the page table) to the
    Bronze listing as one new load, under the date partitions and the declared schema. A day
    with an element lacking a required key writes nothing and is reported; an empty day writes
    nothing. Loading a day again appends it again, as a new load."""
    pages = read_table(spark, pages_path, LISTING_PAGES)
    if dates is None:
        newest = pages.agg(F.max("date")).first()[0]
        dates = [newest] if newest is not None else []
    chosen = pages.where(F.col("date").isin(dates))
    bronze = read_or_empty(spark, bronze_path, BRONZE_LISTING)
    elements = materialize(P.listing_elements(chosen))
    rows = materialize(P.bronze_rows_from_elements(elements, next_load_id(bronze)))
    appended = rows.count()
    append_snapshot(rows, bronze_path, BRONZE_LISTING)
    return BackfillResult(appended, P.summarize_rejects(P.rejects_from_elements(elements)))


def listing_element_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept listing elements lacking required keys, which fail their whole day."""
    return P.element_rejects(load(spark, tables_dir, "listing_pages"))


def listing_refetch_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose stored listing is incomplete and should be refetched."""
    return P.refetch_days(load(spark, tables_dir, "listing_pages"))


def reconciled_days(pages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per day of ``pages``: the films of the raw pages and of Bronze, those that only one side has, and how often
    the day was loaded. Both sides are stacked and grouped by film, which needs no outer join and lets each
    task combine the copies of a day loaded many times."""
    flag = lambda df, raw: df.where("movie_id IS NOT NULL").select("date", "movie_id", F.lit(raw).alias("raw"), F.lit(not raw).alias("bronze"))
    films = flag(P.flatten_pages(pages), True).union(flag(bronze, False)).groupBy("date", "movie_id").agg(
        F.bool_or("raw").alias("raw"), F.bool_or("bronze").alias("bronze"))
    per_day = films.groupBy("date").agg(
        F.count_if("raw").alias("raw_films"), F.count_if("bronze").alias("bronze_films"),
        F.count_if(F.expr("raw AND NOT bronze")).alias("missing_films"), F.count_if(F.expr("bronze AND NOT raw")).alias("extra_films"))
    loads = bronze.select("date", "_load_id").distinct().groupBy("date").agg(F.count("_load_id").alias("loads"))
    return pages.select("date").distinct().join(per_day, "date", "left").join(loads, "date", "left").fillna(0)


def reconcile_listing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose Bronze rows differ from their raw pages show missing or extra films; equal days are listed too."""
    return reconciled_days(load(spark, tables_dir, "listing_pages"), load(spark, tables_dir, "listing_history"))


def as_new_loads(rows: DataFrame, days: DataFrame, bronze: DataFrame) -> DataFrame:
    """``rows`` with a load id per day of ``days``, increasing with the date and above every id in
    ``bronze``."""
    # One row per day: a small table, numbered in date order.
    numbered = days.select("date").distinct().withColumn("__n", F.row_number().over(Window.orderBy("date")))
    load_id = next_load_id(bronze) + F.col("__n") - F.lit(1)
    return (rows.join(numbered, "date").withColumn("_load_id", load_id.cast("bigint"))
            .select(*[f.name for f in BRONZE_LISTING.fields]))


def missing_days(pages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Pages of the days that ``bronze`` lacks."""
    return new_keys_only(pages, bronze.where(F.col("date").isNotNull()).select("date").distinct(), ["date"])


def backfill_rows(pages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Rows appended by loading every day of ``pages`` that ``bronze`` lacks, each day as its own load."""
    todo = missing_days(pages, bronze)
    return as_new_loads(P.bronze_listing_rows(todo, F.lit(0)), todo, bronze)


def backfill_listing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a backfill of the days missing from Bronze appends."""
    return backfill_rows(load(spark, tables_dir, "listing_pages"), load(spark, tables_dir, "listing_history"))


@dataclass(frozen=True)
class BackfillResult:
    """Outcome of a backfill: rows appended by this run and the days that failed to load."""
    appended_rows: int
    failed_days: DataFrame


def write_backfill(spark: SparkSession, pages_path: str, bronze_path: str, days_per_commit: int = 31,
                   only_dates: list[str] | None = None) -> BackfillResult:
    """Job: append missing days (all, or those in ``only_dates``) in ascending order,
    ``days_per_commit`` days per write. The pages are parsed once. A day appears in Bronze as a
    whole, so a rerun after a stop skips every finished day and loads the others in full.
    Failed days (an element lacking a required key) are reported with their missing keys."""
    pages = read_table(spark, pages_path, LISTING_PAGES)
    if only_dates is not None:
        pages = pages.where(F.col("date").isin(only_dates))
    bronze = read_or_empty(spark, bronze_path, BRONZE_LISTING)
    elements = materialize(P.listing_elements(missing_days(pages, bronze)))
    loadable = P.bronze_rows_from_elements(elements, F.lit(0))
    rows = materialize(as_new_loads(loadable, loadable, bronze))
    failed = materialize(P.summarize_rejects(P.rejects_from_elements(elements)))
    days, appended = rows.select("date").distinct().orderBy("date"), rows.count()
    # Day strings of the next chunk only: at most ``days_per_commit`` values.
    chunk = [r["date"] for r in days.limit(days_per_commit).collect()]
    while chunk:
        add_partitions(rows.where(F.col("date").between(chunk[0], chunk[-1])), bronze_path, BRONZE_LISTING)
        chunk = [r["date"] for r in days.where(F.col("date") > chunk[-1]).limit(days_per_commit).collect()]
    discard(elements)
    discard(rows)
    return BackfillResult(appended, failed)


def detail_worklist_ids(pages: DataFrame, bronze: DataFrame, docs: DataFrame) -> DataFrame:
    """Ids listed on the newest day that are neither in Bronze details nor landed."""
    newest = P.newest_date(pages)
    listed = P.flatten_pages(pages.where(F.col("date") == newest)).select("movie_id").where(F.col("movie_id").isNotNull())
    landed = (docs.where(F.col("file_name").endswith(".json"))
              .select(key_from_filename(F.col("file_name")).alias("movie_id")).where(F.col("movie_id").isNotNull()))
    todo = new_keys_only(listed, bronze.select("movie_id"), ["movie_id"])
    return new_keys_only(todo, landed, ["movie_id"]).distinct()


def detail_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film ids whose details must be fetched for the newest listing day."""
    return detail_worklist_ids(load(spark, tables_dir, "listing_pages"), load(spark, tables_dir, "detail_history"),
                               load(spark, tables_dir, "detail_docs"))


def fetch_detail_documents(spark: SparkSession, pages_path: str, bronze_path: str, docs_path: str,
                           fetch: Callable[[int], tuple[int, str | None]], partitions: int | None = None,
                           retries: Retries = Retries(), log_path: str | None = None) -> DataFrame:
    """Job: fetch one document per worklist id and land each successful response once as a
    ``movie_<id>.json`` row of the landed-documents table. Failed ids stay on the worklist.
    Every answer is added to the table at ``log_path``, if given, with its status, the calls it took and the
    time, but without its body. Returns all responses."""
    pages = read_table(spark, pages_path, LISTING_PAGES)
    bronze = read_or_empty(spark, bronze_path, BRONZE_DETAILS)
    docs = read_or_empty(spark, docs_path, DETAIL_DOCS)
    responses = materialize(fetch_by_key(detail_worklist_ids(pages, bronze, docs), fetch, partitions=partitions, retries=retries))
    if log_path:
        log = responses.select(F.col("key").alias("movie_id"), "status", "attempts", F.localtimestamp().cast("timestamp_ntz").alias("fetched_at"))
        append_snapshot(log, log_path, FETCH_LOG, partition_by=())
    fresh = successful(responses).select(
        F.concat(F.lit("movie_"), F.col("key").cast("string"), F.lit(".json")).alias("file_name"),
        "body", F.localtimestamp().cast("timestamp_ntz").alias("landed_at"))
    insert_missing(land_raw(fresh, docs, "file_name"), docs_path, ["file_name"], DETAIL_DOCS)
    return responses


def load_bronze_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze detail rows an insert of the landed documents adds."""
    return D.new_bronze_details(load(spark, tables_dir, "detail_docs"), load(spark, tables_dir, "detail_history"))


def write_bronze_details(spark: SparkSession, docs_path: str, bronze_path: str, quarantine_path: str) -> DataFrame:
    """Job: insert-only merge of newly landed documents on the payload ``movie_id`` (NULL
    matching NULL) and quarantine of rejected files with their reason. A rerun inserts nothing;
    nothing is written when no file is new. Returns the inserted rows."""
    docs = read_table(spark, docs_path, DETAIL_DOCS)
    bronze = read_or_empty(spark, bronze_path, BRONZE_DETAILS)
    good, bad = D.parse_new_details(docs, bronze)
    insert_missing(bad, quarantine_path, ["file_name"], DETAIL_REJECTS)
    return insert_missing(good, bronze_path, ["movie_id"], BRONZE_DETAILS)


def detail_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed ``*.json`` files that cannot be loaded, with the reason."""
    return D.detail_rejects(load(spark, tables_dir, "detail_docs"))


def detail_name_id_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadable files whose payload id differs from the id in their name."""
    return D.name_id_mismatch(load(spark, tables_dir, "detail_docs"))

