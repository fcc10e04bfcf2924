"""Predicted final votes are measured on films that the model has not seen."""

from __future__ import annotations

import os

import numpy as np

from marquee.plans.votes import predict_final_votes, predict_final_votes_from, vote_examples
from marquee.schemas import BRONZE_DETAILS, BRONZE_LISTING
from marquee.sources.tables import load
from tests.conftest import data_root


def test_explains_most_of_the_final_votes(spark):
    tables = os.path.join(data_root(), "sf0.1")
    films = vote_examples(load(spark, tables, "listing_history"), load(spark, tables, "detail_history"))
    both = predict_final_votes(spark, tables).join(films.select("movie_id", "final_votes", "first_date"), "movie_id").toPandas()
    assert len(both) >= 400 and both.movie_id.is_unique and both.first_date.between("2024-01-01", "2024-09-30").all()
    assert np.isfinite(both.votes).all() and (both.votes >= 0).all()
    want, got = np.log1p(both.final_votes.astype(float)), np.log1p(both.votes)
    assert 1 - ((want - got) ** 2).sum() / ((want - want.mean()) ** 2).sum() >= 0.95


def test_examples_worked_by_hand(spark):
    """Film 1 gains ten votes a day and leaves after nine days; 2 leaves too early; 3 has no counts in its first week; 4 has no details."""
    counts = {1: [10 * d for d in range(1, 10)], 2: [5] * 6, 3: [None] * 7 + [8, 9], 4: [1] * 9}
    counts[1][6] = None
    rows = [(m, "t", 5.0, v, 1.0, f"2024-02-{d:02d}", 1, m) for m, votes in counts.items() for d, v in enumerate(votes, 1)]
    listing = spark.createDataFrame(rows, BRONZE_LISTING)
    details = spark.createDataFrame([(m, "t", 90, 1, [(1, "g")], "", "", [], "en", [], "2024-01-01") for m in (1, 2, 3)], BRONZE_DETAILS)
    row, = vote_examples(listing, details).collect()
    assert (row.movie_id, row.days, row.seen_day, row.seen_votes, row.final_votes) == (1, 9, 6, 60, 90) and abs(row.growth - 10) < 1e-9
    assert [tuple(r) for r in predict_final_votes_from(listing, details).collect()] == [(1, 60.0)]  # nothing to learn from
