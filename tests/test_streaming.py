"""Streaming ingest: results equal the batch jobs, and a restart from the checkpoint neither
loses nor repeats rows, even when late responses change days already written."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.plans import ingest
from marquee.schemas import BRONZE_LISTING
from marquee.sources.tables import load
from marquee.streaming import details as SD
from marquee.streaming import listing as SL
from tests.compare import normalize

def _write_files(df, folder: str, parts: int) -> None:
    """Write ``df`` as ``parts`` single-file folders in arrival (fetched_at) order."""
    ordered = df.withColumn("__n", F.ntile(parts).over(Window.orderBy("fetched_at", "date", "page")))
    for i in range(1, parts + 1):
        ordered.where(F.col("__n") == i).drop("__n").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def test_listing_stream_restart_equals_batch(spark, sf001, scratch):
    pages = load(spark, sf001, "listing_pages")
    src = f"{scratch}/src"
    os.makedirs(src)
    staged = f"{scratch}/staged"
    _write_files(pages, staged, 4)
    base = f"{scratch}/out"
    # First run sees two of four arrival slices, the restart sees all four.
    for upto in (2, 4):
        for i in range(1, upto + 1):
            target = f"{src}/part{i}.parquet"
            if not os.path.exists(target):
                f = [n for n in os.listdir(f"{staged}/part{i}") if n.endswith(".parquet")][0]
                os.link(f"{staged}/part{i}/{f}", target)
        q = SL.start_listing_stream(spark, src, f"{base}/raw", f"{base}/bronze", f"{base}/rejects",
                                    f"{base}/ckpt", max_files_per_trigger=1)
        q.awaitTermination()
    got = spark.read.parquet(f"{base}/bronze").select("movie_id", "title", "vote_average", "vote_count",
                                                       "popularity", "date", "_pos")
    want = ingest.load_bronze_listing(spark, sf001).drop("_load_id")
    assert normalize(got.collect()) == normalize(want.collect())
    loads = spark.read.parquet(f"{base}/bronze").groupBy("date").agg(F.count_distinct("_load_id").alias("n"))
    assert loads.where("n != 1").count() == 0


def test_late_failed_page_empties_a_written_day(spark, scratch):
    # Made-up responses: day 2024-01-02 first loads from page 1, then a late response for
    # page 1 fails, so the day must end with no rows at all.
    ok = '{"results": [{"id": 1, "title": "A", "vote_average": 7, "vote_count": 3, "popularity": 1.5}]}'
    first = [("2024-01-02", 1, 200, ok, "2024-01-02 06:00:00"), ("2024-01-03", 1, 200, ok, "2024-01-03 06:00:00")]
    late = [("2024-01-02", 1, 503, "Service Unavailable", "2024-01-05 06:00:00")]
    src, base = f"{scratch}/src", f"{scratch}/out"
    for i, rows in enumerate((first, late)):
        df = spark.createDataFrame(rows, "date string, page int, status int, body string, ts string") \
            .select("date", "page", "status", "body", F.col("ts").cast("timestamp_ntz").alias("fetched_at"))
        df.coalesce(1).write.mode("overwrite").parquet(f"{src}-{i}")
        f = [n for n in os.listdir(f"{src}-{i}") if n.endswith(".parquet")][0]
        os.makedirs(src, exist_ok=True)
        os.link(f"{src}-{i}/{f}", f"{src}/batch{i}.parquet")
        SL.start_listing_stream(spark, src, f"{base}/raw", f"{base}/bronze", f"{base}/rejects", f"{base}/ckpt").awaitTermination()
        days = sorted({r.date for r in spark.read.schema(BRONZE_LISTING).parquet(f"{base}/bronze").collect()})
        assert days == (["2024-01-02", "2024-01-03"] if i == 0 else ["2024-01-03"])
    counts_base = f"{scratch}/counts"
    SL.start_day_count_stream(spark, src, f"{counts_base}/raw", f"{counts_base}/t", f"{counts_base}/ckpt").awaitTermination()
    counts = spark.read.schema(SL.DAY_COUNTS).parquet(f"{counts_base}/t").collect()
    assert [(r.date, r.films) for r in counts] == [("2024-01-03", 1)]


def test_tables_stored_as_folders_of_files(spark, sf0001, scratch):
    for name in ("listing_pages", "detail_docs", "detail_history"):
        load(spark, sf0001, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for query in (SL.stream_daily_listing_counts, SL.stream_listing_pages, SD.stream_detail_docs):
        got = query(spark, scratch).collect()
        assert got and normalize(got) == normalize(query(spark, sf0001).collect())


def test_detail_stream_equals_batch_load(spark, sf001):
    got = SD.stream_detail_docs(spark, sf001)
    want = ingest.load_bronze_details(spark, sf001)
    assert normalize(got.collect()) == normalize(want.collect())


def test_replaying_a_batch_leaves_the_same_tables(spark, sf001, scratch):
    from marquee.streaming.landing import partitioned_table
    pages = load(spark, sf001, "listing_pages")
    first_days = [r.date for r in pages.select("date").distinct().orderBy("date").limit(3).collect()]
    batch0 = pages.where(F.col("date").isin(first_days[:2]))
    batch1 = pages.where(F.col("date").isin(first_days[1:]))
    base = f"{scratch}/replay"
    table = partitioned_table(spark, f"{base}/bronze", BRONZE_LISTING, "date")

    def snapshot():
        return normalize(spark.read.schema(BRONZE_LISTING).parquet(f"{base}/bronze").collect())

    SL.apply_listing_batch(batch0, 0, f"{base}/raw", table, f"{base}/rejects")
    SL.apply_listing_batch(batch1, 1, f"{base}/raw", table, f"{base}/rejects")
    once = snapshot()
    # A crash after batch 1's writes: the engine replays batch 1 with the same id and rows.
    SL.apply_listing_batch(batch1, 1, f"{base}/raw", table, f"{base}/rejects")
    assert snapshot() == once
    assert spark.read.parquet(f"{base}/raw").count() == batch0.count() + batch1.count()
    want = ingest.load_bronze_listing(spark, sf001).where(F.col("date").isin(first_days)).drop("_load_id")
    got = spark.read.schema(BRONZE_LISTING).parquet(f"{base}/bronze").select(*want.columns)
    assert normalize(got.collect()) == normalize(want.collect())


def test_restart_in_a_new_process(spark, scratch):
    import subprocess
    import sys
    # Made-up responses: day 2 loads, then a late failed page 1 empties it; day 3 stays.
    ok = '{"results": [{"id": 1, "title": "A", "vote_average": 7, "vote_count": 3, "popularity": 1.5}]}'
    batches = [[("2024-01-02", 1, 200, ok, "2024-01-02 06:00:00"), ("2024-01-03", 1, 200, ok, "2024-01-03 06:00:00")],
               [("2024-01-02", 1, 503, "Service Unavailable", "2024-01-05 06:00:00"),
                ("2024-01-03", 2, 200, ok.replace('"id": 1', '"id": 2'), "2024-01-05 06:00:00")]]
    src = f"{scratch}/src"
    os.makedirs(src)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "date string, page int, status int, body string, ts string") \
            .select("date", "page", "status", "body", F.col("ts").cast("timestamp_ntz").alias("fetched_at"))
        df.coalesce(1).write.parquet(f"{scratch}/staged{i}")
        f = [n for n in os.listdir(f"{scratch}/staged{i}") if n.endswith(".parquet")][0]
        os.link(f"{scratch}/staged{i}/{f}", f"{src}/batch{i}.parquet")
        done = subprocess.run([sys.executable, "-m", "tests.stream_child", scratch, src], cwd=root,
                              capture_output=True, text=True, timeout=600)
        assert done.returncode == 0, done.stderr[-2000:]
    rows = sorted((r.date, r._pos, r.movie_id) for r in spark.read.schema(BRONZE_LISTING).parquet(f"{scratch}/bronze").collect())
    assert rows == [("2024-01-03", 0, 1), ("2024-01-03", 1, 2)]
    counts = sorted((r.date, r.films) for r in spark.read.schema(SL.DAY_COUNTS).parquet(f"{scratch}/counts").collect())
    assert counts == [("2024-01-03", 2)]
