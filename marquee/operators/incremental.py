"""Key-based set operators that make the jobs incremental and safe to rerun."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool):
    pairs = [(left[k], right[f"__k{i}"]) for i, k in enumerate(keys)]
    conds = [(l.eqNullSafe(r) if null_safe else l == r) for l, r in pairs]
    return reduce(lambda a, b: a & b, conds)


def _renamed_keys(seen: DataFrame, keys: Sequence[str], seen_keys: Sequence[str] | None) -> DataFrame:
    cols = list(seen_keys or keys)
    return seen.select(*[F.col(f"`{c}`").alias(f"__k{i}") for i, c in enumerate(cols)])


def new_keys_only(df: DataFrame, seen: DataFrame, keys: Sequence[str],
                  seen_keys: Sequence[str] | None = None, null_safe: bool = False) -> DataFrame:
    """Rows of ``df`` whose key matches no row of ``seen`` (anti join); duplicates in ``df``
    survive. With ``null_safe`` a NULL key matches a NULL key, so reruns add nothing.
    Never written as NOT IN, which a single NULL on the right would empty."""
    right = _renamed_keys(seen, keys, seen_keys)
    return df.join(right, _key_condition(df, right, keys, null_safe), "left_anti")


def restrict_to_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str],
                     seen_keys: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys_df`` (semi join)."""
    right = _renamed_keys(keys_df, keys, seen_keys)
    return df.join(right, _key_condition(df, right, keys, False), "left_semi")


def union_keys(previous: DataFrame | None, new: DataFrame) -> DataFrame:
    """UNION DISTINCT of two key tables; just the new keys when there is no previous table."""
    return (new if previous is None else previous.unionByName(new)).distinct()
