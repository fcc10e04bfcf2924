"""Landed detail documents as a stream into Bronze details.

Every file is checked against the Bronze details as they were when the stream first started:
that snapshot's keys are saved next to the checkpoint on the first start and reused on every
restart, so a replayed batch sees exactly what it saw the first time. Each batch's inserted rows
and rejects are written under that batch's own partition, so a replay rewrites them instead of
adding them twice. Two new files with one payload id both insert, in whichever batches they
arrive.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.incremental import new_keys_only
from marquee.schemas import BRONZE_DETAILS, DETAIL_DOCS
from marquee.session import scratch_path
from marquee.sources import documents as D
from marquee.sources.tables import read_or_empty, table_files, table_path
from marquee.streaming.landing import BATCH_COL, land_batch


def _start_keys(spark: SparkSession, bronze_path: str, keys_path: str) -> DataFrame:
    try:
        return spark.read.schema("movie_id bigint").parquet(keys_path)
    except AnalysisException:
        read_or_empty(spark, bronze_path, BRONZE_DETAILS).select("movie_id").write.parquet(keys_path)
        return spark.read.schema("movie_id bigint").parquet(keys_path)


def start_detail_stream(spark: SparkSession, source: str, bronze_path: str, inserted_path: str,
                        rejects_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Stream landed documents from the files of ``source`` (a folder or a pattern); inserted rows go to ``inserted_path`` and rejected
    files, with their reason, to ``rejects_path``, both partitioned by batch."""
    existing = _start_keys(spark, bronze_path, f"{checkpoint.rstrip('/')}_start_keys")

    def process(batch: DataFrame, batch_id: int) -> None:
        good, bad = D.parse_new_details(batch, existing)
        new = new_keys_only(good, existing, ["movie_id"], null_safe=True)
        land_batch(new, batch_id, inserted_path)
        land_batch(bad, batch_id, rejects_path)

    reader = spark.readStream.schema(DETAIL_DOCS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_inserted(spark: SparkSession, inserted_path: str) -> DataFrame:
    """All rows the stream has inserted so far, with the Bronze details columns."""
    schema = T.StructType(BRONZE_DETAILS.fields + [T.StructField(BATCH_COL, T.LongType())])
    cols = [f.name for f in BRONZE_DETAILS.fields]
    try:
        return spark.read.schema(schema).parquet(inserted_path).select(*cols)
    except AnalysisException:
        return spark.createDataFrame([], BRONZE_DETAILS).select(*cols)


def stream_detail_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze detail rows inserted by streaming the stored landed documents to completion."""
    base = scratch_path(spark, "stream-details")
    q = start_detail_stream(spark, table_files(tables_dir, "detail_docs"), table_path(tables_dir, "detail_history"),
                            f"{base}/inserted", f"{base}/rejects", f"{base}/checkpoint")
    q.awaitTermination()
    return read_inserted(spark, f"{base}/inserted")
