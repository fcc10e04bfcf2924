"""Lookups and array flattening used to enrich details and build dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, ref: DataFrame, left_on: str, right_on: str,
           columns: Sequence[str] | None = None) -> DataFrame:
    """Case-sensitive left equi-join on differently named keys. Unknown and NULL codes get
    NULL names; a code listed twice in ``ref`` fans out to one row per name.

    No broadcast is forced: the planner broadcasts ``ref`` only when its measured size is below
    ``spark.sql.autoBroadcastJoinThreshold`` (re-checked at run time by adaptive execution) and
    falls back to a shuffle join otherwise.
    """
    wanted = [c for c in (columns or ref.columns) if c != right_on]
    right = ref.select(F.col(f"`{right_on}`").alias("__code"), *[F.col(f"`{c}`") for c in wanted])
    return df.join(right, df[left_on] == right["__code"], "left").drop("__code")


def explode_keep_empty(df: DataFrame, col: str, alias: str) -> DataFrame:
    """One row per element; an empty or NULL array gives one row with a NULL element."""
    return df.withColumn(alias, F.explode_outer(col))


def explode_structs(df: DataFrame, col: str, fields: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL struct element, with ``fields`` lifted to top-level columns
    (``{struct_field: output_name}``)."""
    e = df.select(*keep, F.explode(col).alias("__e")).where(F.col("__e").isNotNull())
    return e.select(*keep, *[F.col("__e")[k].alias(v) for k, v in fields.items()])
