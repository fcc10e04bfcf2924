"""Survival of runs against a table worked out by hand."""

from __future__ import annotations

from marquee.plans.survival import survival_estimate


def test_unfinished_runs_count_as_at_risk_only(spark):
    spans = [("a", 2, True), ("a", 2, True), ("a", 3, False), ("a", 5, True), ("a", 9, False), ("b", 4, True), ("c", 1, False)]
    got = survival_estimate(spark.createDataFrame(spans, "code string, days int, finished boolean"), ["code"]).collect()
    assert sorted((r.code, r.days, r.at_risk, r.ended, round(r.survival, 9)) for r in got) == [
        ("a", 2, 5, 2, 0.6), ("a", 5, 2, 1, 0.3), ("b", 4, 1, 1, 0.0)]
