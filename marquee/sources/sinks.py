"""Writers: partitioned appends, whole-table overwrites and insert-only merges.

Tables are Parquet folders. An insert-only merge is an anti join against the target's keys
followed by an append, so a rerun inserts nothing. There are no transactions: a single writer
is assumed, and readers of a table being written get no isolation.
"""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marquee.operators.clean import conform
from marquee.operators.incremental import new_keys_only, restrict_to_keys
from marquee.session import scratch_path
from marquee.sources.tables import is_missing_path, read_or_empty


def _check_schema(df: DataFrame, path: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
    """Refuse to append to an existing table whose stored data columns differ from ``schema``
    (Parquet itself would accept the mismatched files)."""
    try:
        stored = df.sparkSession.read.parquet(path).schema
    except AnalysisException as err:
        if is_missing_path(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return
        raise
    want = {f.name: f.dataType for f in schema.fields if f.name not in partition_by}
    got = {f.name: f.dataType for f in stored.fields if f.name not in partition_by}
    if want != got:
        raise ValueError(f"schema of {path} differs from the declared schema: {stored.simpleString()}")


def materialize(df: DataFrame, rows: int = 0) -> DataFrame:
    """Write ``df`` once as a Parquet table in a new folder under the shared checkpoint folder
    and read it back. This cuts lineage (a lost executor never reruns the upstream shuffles),
    later passes read only the columns they use, and later writes to the tables ``df`` came
    from cannot change it.

    ``rows`` tells how many rows ``df`` reads. Its scans and shuffles are then dealt to so many tasks that each
    gets about ``TASK_ROWS`` of them at most, however large the table is."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "stage")
    tasks, settings = 1 + rows // TASK_ROWS, {CLEANUP: "true"}
    if tasks > int(spark.conf.get(SHUFFLE_TASKS)):
        settings[SHUFFLE_TASKS] = str(tasks)
    if tasks > int(spark.conf.get(SCAN_TASKS, None) or spark.sparkContext.defaultParallelism):
        settings[SCAN_TASKS] = str(tasks)
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    staged = df.sparkSession.read.schema(df.schema).parquet(path)
    _staged[staged] = path
    return staged


# Deletes the shuffle files of a write when it ends, instead of when the driver happens to collect
# garbage; nothing reads them again.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

TASK_ROWS = 1_000_000
SHUFFLE_TASKS, SCAN_TASKS = "spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"

# Folders written by materialize() in this process and not discarded yet, by the frame reading them.
_staged: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(staged: DataFrame) -> None:
    """Delete the folder behind a frame that ``materialize`` returned in this process, once no
    later step reads it. Any other frame is left alone."""
    path = _staged.pop(staged, None)
    if path:
        jvm = staged.sparkSession._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(staged.sparkSession._jsc.hadoopConfiguration()).delete(target, True)


def write_if_nonempty(df: DataFrame, writer) -> bool:
    """Call ``writer(df)`` only when ``df`` has rows; an empty batch creates no table."""
    if df.isEmpty():
        return False
    writer(df)
    return True


def append_snapshot(df: DataFrame, path: str, schema: T.StructType,
                    partition_by: Sequence[str] = ("date",)) -> bool:
    """Append rows under their partition folders; a rerun appends them again. Rows are
    rebalanced on the partition column first, which splits a very large day into several
    files and merges small ones."""
    out = conform(df, schema)
    _check_schema(out, path, schema, partition_by)

    def write(d: DataFrame) -> None:
        writer = (d.hint("rebalance", *partition_by) if partition_by else d).write.mode("append")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return write_if_nonempty(out, write)


def add_partitions(df: DataFrame, path: str, schema: T.StructType, partition_by: Sequence[str] = ("date",)) -> None:
    """Write whole partitions, replacing those that the table has already. Each one's folder is moved into place as
    a whole once all files are written, so after a stop a partition is there completely or not at
    all (where the file system renames folders in one step), and a rerun writes those that lack."""
    out = conform(df, schema)
    _check_schema(out, path, schema, partition_by)
    (out.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def upsert(changes: DataFrame, path: str, keys: Sequence[str], schema: T.StructType, partition_by: Sequence[str] = ("date",)) -> None:
    """Insert ``changes``, replacing stored rows with the same ``keys``. Only the partitions that hold a change
    are read and written again; each is moved into place as a whole."""
    out = materialize(conform(changes, schema))
    stored = restrict_to_keys(read_or_empty(changes.sparkSession, path, schema), out.select(*partition_by).distinct(), partition_by)
    kept = materialize(new_keys_only(stored, out, keys, null_safe=True))
    add_partitions(kept.unionByName(out), path, schema, partition_by)
    discard(kept)
    discard(out)


def overwrite_table(df: DataFrame, path: str, schema: T.StructType,
                    partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table, every partition, under a declared schema."""
    out = conform(df, schema)
    writer = (out.hint("rebalance", *partition_by) if partition_by else out).write.mode("overwrite")
    writer = writer.option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def insert_missing(df: DataFrame, path: str, keys: Sequence[str], schema: T.StructType,
                   null_safe: bool = True, partition_by: Sequence[str] = ()) -> DataFrame:
    """Insert-only merge: append the rows whose key is not in the table at ``path`` (created
    when absent). Existing rows are never updated or deleted; rows of ``df`` sharing a new key
    all go in. With ``null_safe`` a NULL key matches a NULL key, so a rerun inserts nothing.
    Returns the inserted rows, materialised before the append."""
    spark = df.sparkSession
    out = conform(df, schema)
    target = read_or_empty(spark, path, schema)
    new = materialize(new_keys_only(out, target.select(*keys), keys, null_safe=null_safe))

    def write(d: DataFrame) -> None:
        _check_schema(d, path, schema, partition_by)
        w = d.write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
    write_if_nonempty(new, write)
    return new


def insert_missing_multi(df: DataFrame, path: str, keys: Sequence[str], schema: T.StructType | None = None,
                         null_safe: bool = True) -> DataFrame:
    """The same merge on several keys joined by AND; the schema defaults to ``df``'s own."""
    return insert_missing(df, path, keys, schema or df.schema, null_safe=null_safe)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a small key table as headered CSV."""
    df.write.mode("overwrite").option("header", True).csv(path)
