"""Column -> Column building blocks used by the jobs. All are built-in expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating category labels of the Silver listing, lowest to highest quartile.
RATING_LABELS = ["Mala", "Regular", "Buena", "Excelente"]

# Homepage keywords that mark a film as available on a streaming platform. They form an
# unanchored, case-insensitive regular expression, so '.' matches any character.
PLATFORM_PATTERNS = ["netflix", "tv.apple", "primevideo", "disneyplus", "hbo", "paramountplus", "mubi", "amazon"]

# Default title for a film without one.
UNTITLED = "Sin título"


def bucket_label(value: Column, edges: Sequence[Column | float], labels: Sequence[str]) -> Column:
    """Right-closed bins: ``value <= edges[0]`` gets ``labels[0]``, ..., above the last edge the
    last label. With equal edges the lowest matching label wins; a NULL value stays NULL."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    expr = None
    for edge, label in zip(edges, labels):
        cond = value <= (edge if isinstance(edge, Column) else F.lit(edge))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(value.isNotNull(), F.lit(labels[-1]))


def keyword_flag(text: Column, patterns: Sequence[str] = PLATFORM_PATTERNS) -> Column:
    """True when ``text`` matches any pattern anywhere, ignoring case; NULL text gives False."""
    return F.coalesce(text.rlike("(?i)" + "|".join(patterns)), F.lit(False))


def blank_to_default(text: Column, default: str = "unknown") -> Column:
    """NULL or the empty string becomes ``default``; other text (even blanks) is kept."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def parse_date(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text -> DATE; impossible dates, empty or malformed text give NULL."""
    return F.try_to_date(text, fmt)


def parse_midnight(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text -> TIMESTAMP_NTZ at midnight; unparseable text gives NULL."""
    return parse_date(text, fmt).cast("timestamp_ntz")


def pluck(structs: Column, field_name: str = "id") -> Column:
    """Array of structs -> array of one field, in order, duplicates kept. NULL elements are
    dropped, a NULL field gives a NULL element, and a NULL array gives an empty array."""
    kept = F.filter(structs, lambda s: s.isNotNull())
    return F.coalesce(F.transform(kept, lambda s: s[field_name]), F.array().cast("array<bigint>"))


def distinct_ids(structs: Column, field_name: str = "id") -> Column:
    """Distinct non-null values of one struct field across the non-null elements."""
    ids = F.transform(F.filter(structs, lambda s: s.isNotNull()), lambda s: s[field_name])
    return F.array_distinct(F.filter(ids, lambda i: i.isNotNull()))


def array_to_text(codes: Column) -> Column:
    """Render a string array as ``['US' 'GB']``: each code quoted, joined by one space; an empty
    or NULL array gives ``[]`` and a NULL element prints as ``None``."""
    quoted = F.transform(
        F.coalesce(codes, F.array().cast("array<string>")),
        lambda c: F.when(c.isNull(), F.lit("None")).otherwise(F.concat(F.lit("'"), c, F.lit("'"))),
    )
    return F.concat(F.lit("["), F.array_join(quoted, " "), F.lit("]"))


def key_from_filename(name: Column) -> Column:
    """The integer between the first '_' and the next '_' or '.', e.g. ``movie_12.json`` -> 12;
    NULL when there is no such text or it is not an integer."""
    text = F.regexp_extract(name, r"^[^_]*_([^_.]*)", 1)
    return F.when(F.instr(name, "_") > 0, text.try_cast("long"))


def snapshot_date(stamp: Column) -> Column:
    """File stamp ``yyyyMMdd`` -> partition value ``yyyy-MM-dd``; NULL when not a real date."""
    return F.date_format(F.try_to_date(stamp, "yyyyMMdd"), "yyyy-MM-dd")


def lerp(lo: Column, hi: Column, t: Column) -> Column:
    """Linear interpolation between two sorted neighbours, evaluated from the nearer end so
    that results agree with the usual array-library formula to the last bit."""
    d = hi - lo
    return F.when(t >= 0.5, hi - d * (F.lit(1.0) - t)).otherwise(lo + d * t)
