"""Strictly typed access to JSON fields held as VARIANT values.

Raw documents are parsed once with ``try_parse_json``; unparseable text becomes NULL. A field is
read only when its JSON type matches: a string ``"12"`` is not an integer and a number is not a
string. An absent key is SQL NULL while a JSON ``null`` is a variant null, so key presence and
null values stay distinguishable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Variant type names that JSON integers and other numbers parse into.
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
FLOAT_TYPES = ["FLOAT", "DOUBLE"]


# Closes the array that parse() puts around a text. No text can hold it, as it is drawn anew for each process.
LAST = uuid.uuid4().hex
# Of a key that an object holds more than once, the last value counts, as in most JSON readers.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def parse(text: Column) -> Column:
    """JSON text -> VARIANT; NULL when the text is not exactly one JSON value (including empty text).
    Sets the session to accept repeated keys.

    The parser ignores what follows a complete value. So the text is read as the first of two array
    elements: with anything behind its value, the second one is missing, moved or unreadable."""
    SparkSession.active().conf.set(REPEATED_KEYS, "true")
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{LAST}"]')))

    def first_of_two(v: Column) -> Column:
        whole = (F.try_variant_get(v, "$[1]", "string") == LAST) & field(v, "$[2]").isNull()
        return F.when(whole, field(v, "$[0]"))
    # Inside an array, so that the text is parsed once for all uses.
    return F.transform(F.array(both), first_of_two)[0]


def field(v: Column, path: str) -> Column:
    """The variant at ``path``; SQL NULL when absent, a variant null for a JSON null."""
    return F.try_variant_get(v, path, "variant")


def type_of(v: Column) -> Column:
    """Variant type name, e.g. ``BIGINT``, ``STRING``, ``OBJECT<...>``; NULL for SQL NULL."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(type_of(v).startswith("OBJECT"), F.lit(False))


def has_key(v: Column, key: str) -> Column:
    """True when the object has ``key``, even with a null value; False for non-objects."""
    return field(v, f"$.{key}").isNotNull()


def as_long(v: Column, path: str = "$") -> Column:
    """A JSON integer as BIGINT; any other JSON type, absent or null gives NULL."""
    f = field(v, path)
    return F.when(type_of(f).isin(INTEGER_TYPES), F.try_variant_get(f, "$", "bigint"))


def as_double(v: Column, path: str = "$") -> Column:
    """Any JSON number as DOUBLE (integers widen); other types give NULL."""
    f = field(v, path)
    t = type_of(f)
    numeric = t.isin(INTEGER_TYPES + FLOAT_TYPES) | t.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(f, "$", "double"))


def as_string(v: Column, path: str = "$") -> Column:
    """A JSON string, decoded; other types give NULL."""
    f = field(v, path)
    return F.when(type_of(f) == "STRING", F.try_variant_get(f, "$", "string"))


def as_array(v: Column, path: str = "$") -> Column:
    """A JSON array as ARRAY<VARIANT>; NULL when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")
