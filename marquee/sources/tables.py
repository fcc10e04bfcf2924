"""Readers for stored tables and lookups."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_files(tables_dir: str, name: str) -> str:
    """A pattern for the file or the folder of files that holds table ``name``. A stream takes a single
    file only by a pattern."""
    return f"{tables_dir.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Full scan of a table's current contents, with a declared schema when given (so that a
    partition column such as ``date`` stays a string)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return read_table(spark, table_path(tables_dir, name), TABLES.get(name))


def is_missing_path(err: AnalysisException) -> bool:
    """True when a read failed only because the path does not exist."""
    cond = err.getCondition() if hasattr(err, "getCondition") else err.getErrorClass()
    return cond == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Treat a table that does not exist yet as empty. Only a missing path counts; any other
    read error is raised."""
    try:
        return read_table(spark, path, schema)
    except AnalysisException as err:
        if is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def read_parquet_dir(spark: SparkSession, path: str) -> DataFrame:
    """A table folder as plain, possibly partitioned Parquet with its stored schema and Spark's
    partition discovery (types of partition values are inferred; use ``read_table`` with a
    schema to keep a ``date`` partition as text)."""
    return (spark.read.option("recursiveFileLookup", "false")
            .option("basePath", path).parquet(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "ISO-8859-1") -> DataFrame:
    """Headered CSV such as the Latin-1 lookups and the id ledger. The text ``NA`` stays a
    string: only empty fields are NULL."""
    return (spark.read.schema(schema).option("header", True).option("encoding", encoding)
            .option("nullValue", "").option("mode", "FAILFAST").csv(path))
