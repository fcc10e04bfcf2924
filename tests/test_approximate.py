"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from marquee.operators.quantiles import QUARTILES
from marquee.plans import history, listing
from marquee.sources.tables import load


def _sorted_ratings(spark, tables_dir):
    clean = listing.clean_listing(load(spark, tables_dir, "listing_history"), columns=["vote_average"])
    return sorted(r[0] for r in clean.select("vote_average").collect())


def _rank_ok(values, v, p, tol):
    """A value whose ascending rank range (1-based, ties spanning) meets p*n +- tol*n."""
    n = len(values)
    lo_rank = bisect.bisect_left(values, v) + 1
    hi_rank = bisect.bisect_right(values, v)
    return lo_rank <= hi_rank and hi_rank >= p * n - tol * n and lo_rank <= p * n + tol * n


def test_approx_quartiles_within_rank_error(spark, sf001):
    values = _sorted_ratings(spark, sf001)
    row = listing.approx_vote_quartiles(spark, sf001).first()
    assert row.n == len(values)
    for p, q in zip(QUARTILES, (row.q1, row.q2, row.q3)):
        assert _rank_ok(values, q, p, 0.01)


def test_approx_labels_match_some_valid_edges(spark, sf001):
    values = _sorted_ratings(spark, sf001)
    exact = {(r.movie_id, r.date): r for r in listing.build_silver_listing(spark, sf001).collect()}
    approx = {(r.movie_id, r.date): r for r in listing.approx_silver_labels(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(exact[k][:5] == approx[k][:5] for k in exact)
    # Recover the edges the approximate labels imply and check each is an admissible value.
    order = ["Mala", "Regular", "Buena", "Excelente"]
    for i, p in enumerate(QUARTILES):
        top = max(r.vote_average for r in approx.values() if order.index(r.rating_category) <= i)
        assert _rank_ok(values, top, p, 0.005)


def test_approx_distinct_per_day(spark, sf001):
    got = {r.date: r.films for r in history.approx_distinct_movies_per_day(spark, sf001).collect()}
    lh = load(spark, sf001, "listing_history").where("movie_id is not null and date is not null")
    exact = {r.date: r.n for r in lh.groupBy("date").agg(F.count_distinct("movie_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert (got[d] == n) if n <= 100 else abs(got[d] - n) <= 0.05 * n
