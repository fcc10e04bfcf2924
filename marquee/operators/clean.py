"""Cleaning operators: null keys, defaults, casts, schema conformance and per-key dedup."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def drop_null_keys(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any of ``cols`` (or in any column when ``cols`` is None)."""
    return df.dropna(how="any", subset=list(cols) if cols else None)


def impute(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Per-column constants for NULL; for floating columns NaN is replaced too. Empty strings
    are left alone."""
    return df.fillna(dict(defaults))


def cast_columns(df: DataFrame, types: Mapping[str, str | T.DataType]) -> DataFrame:
    """Cast the named columns; under ANSI mode a lossy integer cast raises."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select, order and type the columns of ``schema``; extras are dropped and a missing
    column raises."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that is smallest in ``order_by``.

    Written as ``min(struct(order..., rest...))`` grouped by the keys rather than a window:
    the aggregate combines copies inside each map task before the shuffle, so a key that
    holds a large share of all rows (a day loaded many times) never lands whole in one task.
    Rows that tie on ``order_by`` must be identical for the result to be fixed.
    """
    keys, order_by = list(keys), list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.min(F.struct(*[F.col(f"`{c}`") for c in order_by + rest])).alias("_first")
    return (df.groupBy(*keys).agg(packed)
            .select(*[F.col(f"`{c}`") if c in keys else F.col(f"_first.`{c}`").alias(c) for c in df.columns]))


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of the projection; NULLs compare equal."""
    return (df.select(*cols) if cols else df).distinct()
