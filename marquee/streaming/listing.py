"""Listing page responses as a stream: Bronze listing rows and running distinct-film counts.

Responses can arrive days after their listing day, and a late failed page removes later pages
from its day. Each micro-batch therefore lands its responses (idempotently, by batch id) and
rebuilds only the days it touched from every response landed for those days, replacing those
days' partitions. The checkpoint records which batches are done; a replayed batch rewrites the
same partitions with the same rows, so restarts neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.schemas import BRONZE_LISTING, LISTING_PAGES
from marquee.session import scratch_path
from marquee.sources.sinks import materialize
from marquee.sources import pages as P
from marquee.sources.tables import table_files
from marquee.streaming.landing import land_batch, partitioned_table, read_landed, replace_partitions

DAY_COUNTS = T.StructType([T.StructField("films", T.LongType()), T.StructField("date", T.StringType())])


def _page_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(LISTING_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _touched_days(batch: DataFrame) -> list[str]:
    # Days present in one micro-batch: bounded by the batch, not by the table.
    return [r["date"] for r in batch.select("date").distinct().collect() if r["date"] is not None]


def apply_listing_batch(batch: DataFrame, batch_id: int, raw_path: str, bronze_table: str,
                        rejects_path: str) -> None:
    """One micro-batch: land its responses under its batch id, rebuild the days it touched from
    every landed response, replace those days in Bronze and record the rejects. Applying the
    same batch again (a replay) leaves the same tables."""
    spark = batch.sparkSession
    days = _touched_days(batch)
    if not days:
        return
    land_batch(batch, batch_id, raw_path)
    pages = read_landed(spark, raw_path, LISTING_PAGES).where(F.col("date").isin(days))
    # Parse the touched days once; rows, present days and rejects are cut from the stage.
    elements = materialize(P.listing_elements(pages))
    replace_partitions(P.bronze_rows_from_elements(elements, F.lit(batch_id + 1)), bronze_table, "date", days)
    land_batch(P.rejects_from_elements(elements), batch_id, rejects_path)


def start_listing_stream(spark: SparkSession, source: str, raw_path: str, bronze_path: str,
                         rejects_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Stream page responses from the files of ``source`` (a folder or a pattern) into the Bronze listing at ``bronze_path``
    (partitioned by date). Days lacking a required key load nothing; their rejected elements
    are recorded at ``rejects_path`` per batch."""
    table = partitioned_table(spark, bronze_path, BRONZE_LISTING, "date")

    def process(batch: DataFrame, batch_id: int) -> None:
        apply_listing_batch(batch, batch_id, raw_path, table, rejects_path)

    writer = _page_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(process)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_day_count_stream(spark: SparkSession, source: str, raw_path: str, counts_path: str,
                           checkpoint: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Stream page responses into a table of distinct non-NULL film ids per listing day,
    recomputed for every day a micro-batch touches."""
    table = partitioned_table(spark, counts_path, DAY_COUNTS, "date")

    def process(batch: DataFrame, batch_id: int) -> None:
        days = _touched_days(batch)
        if not days:
            return
        land_batch(batch, batch_id, raw_path)
        pages = read_landed(spark, raw_path, LISTING_PAGES).where(F.col("date").isin(days))
        counts = materialize(P.flatten_pages(pages).groupBy("date")
                             .agg(F.count_distinct("movie_id").alias("films")).select("films", "date"))
        replace_partitions(counts, table, "date", days)

    writer = _page_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(process)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze listing rows produced by streaming the stored page responses to completion into a
    fresh folder under the checkpoint folder."""
    base = scratch_path(spark, "stream-listing")
    q = start_listing_stream(spark, table_files(tables_dir, "listing_pages"), f"{base}/raw", f"{base}/bronze",
                             f"{base}/rejects", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(BRONZE_LISTING).parquet(f"{base}/bronze").select(*[f.name for f in BRONZE_LISTING.fields])


def stream_daily_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct films per listing day, produced by streaming the stored page responses."""
    base = scratch_path(spark, "stream-counts")
    q = start_day_count_stream(spark, table_files(tables_dir, "listing_pages"), f"{base}/raw", f"{base}/counts",
                               f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(DAY_COUNTS).parquet(f"{base}/counts").select("date", "films")
