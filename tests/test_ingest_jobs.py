"""Page flattening, Bronze listing loads, backfill with resume, and the fetch worklist."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from marquee.plans import ingest as IG
from marquee.schemas import BRONZE_DETAILS, BRONZE_LISTING, DETAIL_DOCS, LISTING_PAGES, LISTING_SNAPSHOT
from marquee.sources.fetch import Retries, fetch_by_key


def element(i):
    return {"id": i, "title": f"T{i}", "vote_average": 5, "vote_count": 1, "popularity": 1.0}


def page(date, n, status, body, minute=0):
    return (date, n, status, body, dt.datetime(2024, 1, 1, 6, minute))


def body(*ids):
    return json.dumps({"page": 1, "results": [element(i) for i in ids]})


# Made-up responses for one day: page 2 has no results, page 4 failed, page 5 came anyway.
DAY = [page("2024-01-01", 1, 200, body(1, 2)), page("2024-01-01", 2, 200, "{}"),
       page("2024-01-01", 3, 200, body(2, 3, 4)), page("2024-01-01", 4, 500, "Internal error"),
       page("2024-01-01", 5, 200, body(5))]


def pages_df(spark, rows):
    return spark.createDataFrame(rows, LISTING_PAGES)


def test_snapshots_land_once(spark, scratch):
    src = f"{scratch}/pages"
    pages_df(spark, DAY).write.parquet(src)
    first = IG.write_listing_snapshots(spark, src, f"{scratch}/landed")
    again = IG.write_listing_snapshots(spark, src, f"{scratch}/landed")
    assert first.count() == 5 and again.count() == 0
    assert spark.read.schema(LISTING_SNAPSHOT).parquet(f"{scratch}/landed").count() == 5


def test_backfill_resumes_without_duplicates(spark, scratch):
    days = [page(f"2024-01-{d:02d}", 1, 200, body(d, d + 100)) for d in range(1, 8)]
    days.append(page("2024-01-08", 1, 200, json.dumps({"results": [{"id": 1}]})))
    src, bronze = f"{scratch}/pages", f"{scratch}/bronze"
    pages_df(spark, days).write.parquet(src)
    # Bronze already holds day 2.
    spark.createDataFrame([(2, "x", 1.0, 1, 1.0, "2024-01-02", 5, 0)], BRONZE_LISTING) \
        .write.partitionBy("date").parquet(bronze)
    expected = IG.backfill_rows(pages_df(spark, days), spark.read.schema(BRONZE_LISTING).parquet(bronze))
    assert expected.select("date").distinct().count() == 6
    ids = {r.date: r._load_id for r in expected.select("date", "_load_id").distinct().collect()}
    assert sorted(ids, key=ids.get) == sorted(ids) and min(ids.values()) > 5
    # A run that stopped part way: it only got to commit days up to 2024-01-04.
    pages_df(spark, days[:4]).write.parquet(f"{scratch}/first_pages")
    first = IG.write_backfill(spark, f"{scratch}/first_pages", bronze, days_per_commit=2)
    rest = IG.write_backfill(spark, src, bronze, days_per_commit=2)
    again = IG.write_backfill(spark, src, bronze, days_per_commit=2)
    assert (first.appended_rows, rest.appended_rows, again.appended_rows) == (6, 6, 0)
    assert [r.date for r in again.failed_days.collect()] == ["2024-01-08"]
    got = spark.read.schema(BRONZE_LISTING).parquet(bronze)
    assert got.count() == 1 + 12
    assert got.groupBy("date", "_pos").count().where("count > 1").count() == 0
    loads = {r.date: r._load_id for r in got.where("date != '2024-01-02'").select("date", "_load_id").distinct().collect()}
    assert len(loads) == 6 and sorted(loads, key=loads.get) == sorted(loads) and min(loads.values()) > 5


def test_backfill_after_a_stop_during_a_write(spark, scratch):
    days = [page(f"2024-01-{d:02d}", 1, 200, body(d, d + 100)) for d in range(1, 4)]
    src, bronze = f"{scratch}/pages", f"{scratch}/bronze"
    pages_df(spark, days).write.parquet(src)
    # Day 1 was moved into place; half of day 2 is still where a stopped write keeps its files.
    row = (2, "x", 1.0, 1, 1.0, 1, 0)
    columns = "movie_id long, title string, vote_average double, vote_count long, popularity double, _load_id long, _pos int"
    IG.write_backfill(spark, src, bronze, only_dates=["2024-01-01"])
    spark.createDataFrame([row], columns).write.parquet(f"{bronze}/.spark-staging-1/date=2024-01-02")
    assert IG.write_backfill(spark, src, bronze).appended_rows == 4
    got = spark.read.schema(BRONZE_LISTING).parquet(bronze)
    assert sorted((r.date, r.movie_id) for r in got.collect()) == [
        (f"2024-01-{d:02d}", i) for d in range(1, 4) for i in (d, d + 100)]


def test_worklist_and_fetch_with_a_fake_service(spark, scratch):
    src = f"{scratch}/pages"
    pages_df(spark, DAY).write.parquet(src)
    spark.createDataFrame([(1, "A", None, None, [], None, None, [], None, [], None)], BRONZE_DETAILS) \
        .write.parquet(f"{scratch}/bronze")
    spark.createDataFrame([("movie_3.json", "{}", dt.datetime(2024, 1, 1))], DETAIL_DOCS).write.parquet(f"{scratch}/docs")
    work = IG.detail_worklist_ids(pages_df(spark, DAY), spark.read.parquet(f"{scratch}/bronze"),
                                  spark.read.parquet(f"{scratch}/docs"))
    assert sorted(r.movie_id for r in work.collect()) == [2, 4]

    def fake_fetch(movie_id: int):
        # Stands in for the remote service in this test: 4 is not found.
        return (404, None) if movie_id == 4 else (200, json.dumps({"id": movie_id}))

    responses = IG.fetch_detail_documents(spark, src, f"{scratch}/bronze", f"{scratch}/docs", fake_fetch, log_path=f"{scratch}/log")
    assert sorted((r.movie_id, r.status, r.attempts) for r in spark.read.parquet(f"{scratch}/log").collect()) == [(2, 200, 1), (4, 404, 1)]
    assert sorted((r.key, r.status) for r in responses.collect()) == [(2, 200), (4, 404)]
    landed = sorted(r.file_name for r in spark.read.schema(DETAIL_DOCS).parquet(f"{scratch}/docs").collect())
    assert landed == ["movie_2.json", "movie_3.json"]
    again = IG.detail_worklist_ids(pages_df(spark, DAY), spark.read.parquet(f"{scratch}/bronze"),
                                   spark.read.parquet(f"{scratch}/docs"))
    assert [r.movie_id for r in again.collect()] == [4]


def test_fetch_by_key_calls_once_per_distinct_key(spark):
    keys = spark.createDataFrame([(1,), (1,), (2,), (None,)], "movie_id long")
    out = fetch_by_key(keys, lambda k: (200, str(k)), partitions=2)
    assert sorted((r.key, r.body) for r in out.collect()) == [(1, "1"), (2, "2")]


def test_bronze_load_of_chosen_days_appends_again_on_reload(spark, scratch):
    bad_day = [page("2024-01-09", 1, 200, json.dumps({"results": [{"id": 1, "title": "A"}]}))]
    src, bronze = f"{scratch}/pages", f"{scratch}/bronze"
    pages_df(spark, DAY + bad_day).write.parquet(src)
    first = IG.write_bronze_listing(spark, src, bronze, ["2024-01-01", "2024-01-09"])
    assert first.appended_rows == 5
    assert [(r.date, r.missing_keys) for r in first.failed_days.collect()] == \
        [("2024-01-09", ["popularity", "vote_average", "vote_count"])]
    again = IG.write_bronze_listing(spark, src, bronze, ["2024-01-01"])
    got = spark.read.schema(BRONZE_LISTING).parquet(bronze)
    assert again.appended_rows == 5 and got.count() == 10
    assert sorted(r._load_id for r in got.select("_load_id").distinct().collect()) == [1, 2]
    assert IG.write_bronze_listing(spark, src, bronze).appended_rows == 0  # the newest day failed


def test_fetch_uses_several_tasks_and_outlives_a_raising_call(spark, scratch):
    spark.range(3000).withColumnRenamed("id", "movie_id").coalesce(1).write.parquet(f"{scratch}/ids")

    def fetch(k):
        if k == 7:
            raise TimeoutError("no answer")
        return 200, "{}"
    got = fetch_by_key(spark.read.parquet(f"{scratch}/ids"), fetch).withColumn("task", F.spark_partition_id())
    assert got.select("task").distinct().count() > 1
    assert got.where("status = 200").count() == 2999
    assert [(r.key, r.status, r.body) for r in got.where("status <> 200").collect()] == [(7, 0, "TimeoutError('no answer')")]


def test_fetch_asks_again_where_that_may_help(spark, scratch):
    """A made-up service that answers some films at the third call only; calls are counted in files."""
    def fetch(k):
        with open(f"{scratch}/{k}", "a+") as f:
            f.write("x")
            f.seek(0)
            calls = len(f.read())
        return (404, None) if k == 1 else (200, "{}") if calls > 2 else (429 + 71 * (k == 3), "busy")
    ids = spark.createDataFrame([(1,), (2,), (3,)], "movie_id long")
    got = {r.key: (r.status, r.attempts) for r in fetch_by_key(ids, fetch, retries=Retries(attempts=4, wait=0.01)).collect()}
    assert got == {1: (404, 1), 2: (200, 3), 3: (200, 3)}
    few = fetch_by_key(ids.where("movie_id = 2").selectExpr("movie_id + 2 AS movie_id"), fetch, retries=Retries(attempts=2, wait=0.01)).first()
    assert (few.status, few.body, few.attempts) == (429, "busy", 2)
