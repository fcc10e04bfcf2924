"""Data-quality profiles: null counts, duplicates, ranges, frequencies and samples.

Each profile is one aggregation pass; per-column results are unpivoted from a single row, so
the table is scanned once however many columns it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.sinks import materialize


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def column_profile(df: DataFrame, only_with_nulls: bool = False) -> DataFrame:
    """One row per column: ``column_name``, ``data_type`` (Spark's lower-case type string) and
    ``null_count``. NaN is a value, not a NULL."""
    counts = df.agg(*[F.count_if(_c(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"n{i}").cast("bigint").alias("null_count"))
            for i, f in enumerate(df.schema.fields)]
    out = counts.select(F.inline(F.array(*rows)))
    return out.where(F.col("null_count") > 0) if only_with_nulls else out


def rows_with_nulls(df: DataFrame) -> DataFrame:
    """Rows with a NULL in at least one top-level column."""
    return df.where(reduce(lambda a, b: a | b, [_c(c).isNull() for c in df.columns]))


def duplicate_count(df: DataFrame, keys: Sequence[str] | None = None,
                    names: Sequence[str] = ("total_rows", "distinct_rows", "duplicate_rows")) -> DataFrame:
    """One row: total rows, distinct values of ``keys`` (all columns by default; NULL equals
    NULL and NaN equals NaN) and the surplus, total minus distinct. Grouping first lets every
    map task collapse its own copies before the shuffle. The sizes of the groups are staged, by so many
    tasks that the groups of one stay few."""
    cols = list(keys) if keys else df.columns
    groups = materialize(df.groupBy(*[_c(c) for c in cols]).agg(F.count(F.lit(1)).alias("__n")).select("__n"), df.count())
    total, distinct, surplus = names
    agg = groups.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias(total),
                     F.count(F.lit(1)).cast("bigint").alias(distinct))
    return agg.withColumn(surplus, F.col(total) - F.col(distinct))


def duplicate_key_groups(df: DataFrame, keys: Sequence[str], count_name: str = "counts") -> DataFrame:
    """Keys (without NULLs) occurring in more than one row, with their number of rows."""
    return (df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def column_range(df: DataFrame, col: str, names: Sequence[str] = ("min_date", "max_date", "days")) -> DataFrame:
    """Smallest and largest non-NULL value and the number of distinct non-NULL values."""
    lo, hi, n = names
    return df.agg(F.min(col).alias(lo), F.max(col).alias(hi), F.count_distinct(col).cast("bigint").alias(n))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-NULL value."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def first_rows(df: DataFrame, order_by: Sequence[str | Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in an explicit order (a distributed top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def last_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The last ``n`` rows in ascending ``order_by`` order, returned in ascending order."""
    tail = df.orderBy(*[F.col(c).desc() for c in order_by]).limit(n)
    return tail.orderBy(*order_by)
