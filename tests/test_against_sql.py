"""Every query that has a SQL statement beside its code matches DuckDB on the same tables."""

from __future__ import annotations

import glob
import os

import pytest

import marquee.plans as plans_pkg
from marquee.plans import catalog, details, dimensions, history, ingest, listing, mart, profiling, survival
from marquee.streaming import details as detail_stream
from marquee.streaming import listing as listing_stream
from tests.compare import assert_same

QUERIES = {}
for module in (catalog, details, dimensions, history, ingest, listing, mart, profiling, survival, detail_stream, listing_stream):
    for name in dir(module):
        QUERIES.setdefault(name, getattr(module, name))

SQL_DIR = os.path.dirname(plans_pkg.__file__)
SQL = {os.path.basename(p)[:-4]: open(p).read() for p in sorted(glob.glob(os.path.join(SQL_DIR, "*.sql")))}


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, sf001, name):
    assert_same(QUERIES[name](spark, sf001), sf001, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    """The same on a small copy of the tables with nulls, repeated rows and repeated keys."""
    assert_same(QUERIES[name](spark, odd_dir), odd_dir, SQL[name])
