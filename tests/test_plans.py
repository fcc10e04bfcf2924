"""Physical plans stay scalable: no pairwise joins, no Python evaluation, partial aggregation
before shuffles of hot keys, and partial top-k before shuffles of top-k reports."""

from __future__ import annotations

import glob
import os

import pytest

import marquee.plans as plans_pkg
from marquee.plans import catalog, details, dimensions, history, ingest, listing, mart, prediction, profiling, survival
from marquee.plans.listing import first_listed_rows
from marquee.sources.tables import load

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
MODULES = (catalog, details, dimensions, history, ingest, listing, mart, prediction, profiling, survival)
SQL_NAMES = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(os.path.dirname(plans_pkg.__file__), "*.sql")))
NAMES = [n for n in SQL_NAMES if not n.startswith("stream_")] + [
    "approx_vote_quartiles", "approx_silver_labels", "approx_distinct_movies_per_day", "company_components"]


def _query(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_pairwise_join_or_python(spark, sf0001, name):
    plan = _plan(_query(name)(spark, sf0001))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_first_row_dedup_combines_before_the_shuffle(spark, sf0001):
    plan = _plan(first_listed_rows(load(spark, sf0001, "listing_history"), ["popularity"]))
    assert "partial_min" in plan
    assert plan.index("partial_min") > plan.index("Exchange")  # the partial step sits below the exchange


@pytest.mark.parametrize("name", ["top_popular_per_day", "top_rated_per_genre"])
def test_top_k_is_limited_per_task(spark, sf0001, name):
    assert "WindowGroupLimit" in _plan(_query(name)(spark, sf0001))
