"""Exactly-once building blocks for ``foreachBatch`` sinks.

A micro-batch may be replayed after a failure, with the same id and the same rows. Every write
below is keyed by the batch id or by the partitions it recomputes, so a replay rewrites the same
partitions with the same content instead of adding rows twice.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "_batch"


def land_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's input under its own ``_batch`` partition; a replay of the same
    batch overwrites that partition only."""
    (batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(path))


def read_landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything landed so far, without the batch column; empty before the first batch."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())])
    try:
        return spark.read.schema(full).parquet(path).drop(BATCH_COL)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def partitioned_table(spark: SparkSession, path: str, schema: T.StructType, partition_col: str) -> str:
    """Register (once per session) a Parquet table at ``path`` partitioned by ``partition_col``,
    so single partitions can be replaced with Spark's INSERT OVERWRITE; returns its name."""
    name = "marquee_sink_" + hashlib.sha1(path.encode()).hexdigest()[:16]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != partition_col)
    part = next(f for f in schema.fields if f.name == partition_col)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}, `{part.name}` {part.dataType.simpleString()}) "
              f"USING parquet PARTITIONED BY (`{partition_col}`) LOCATION '{_quote(path)}'")
    if _has_data(spark, path):
        # A restart in a new session: make partitions written before known to the catalog.
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def _has_data(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def replace_partitions(rows: DataFrame, table: str, partition_col: str, keys: list[str]) -> None:
    """Make the partitions ``keys`` of ``table`` hold exactly ``rows``: partitions with rows are
    replaced (dynamic overwrite), partitions left without rows are emptied."""
    spark = rows.sparkSession
    cols = [c for c in spark.table(table).columns]
    # insertInto follows the session's overwrite mode, not a writer option.
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        rows.select(*cols).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, before)
    present = {r[0] for r in rows.select(partition_col).distinct().collect()}
    emptied = sorted(set(keys) - present)
    if not emptied:
        return
    data = T.StructType([f for f in spark.table(table).schema.fields if f.name != partition_col])
    view = f"{table}_empty"
    spark.createDataFrame([], data).createOrReplaceTempView(view)
    for key in emptied:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{partition_col}` = '{_quote(key)}') SELECT * FROM {view}")
