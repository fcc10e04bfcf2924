"""Stored results carried forward equal a full rebuild after each of several days."""

from __future__ import annotations

import random

from marquee.plans.extend import extend_rating_changes, extend_silver_listing
from marquee.plans.history import rating_changes
from marquee.plans.listing import silver_listing
from marquee.schemas import BRONZE_LISTING, RATING_CHANGES, SILVER_LISTING
from tests.compare import normalize


def made_up_day(day, load):
    rng = random.Random(day)
    return [(m, f"F{m}", rng.choice([None, float("nan"), rng.randrange(100) / 10]), rng.randrange(50), 1.0, f"2024-01-{day:02d}", load, m)
            for m in rng.sample(range(30), 12)]


def test_rating_changes_and_silver_days_in_any_order(spark, scratch):
    rows = []
    for load, day in enumerate([5, 9, 2, 7, 12]):  # 2 and 7 come late
        new = made_up_day(day, load)
        rows += new
        listing, fresh = (spark.createDataFrame(r, BRONZE_LISTING) for r in (rows, new))
        for path, schema, whole, extend in (
                (f"{scratch}/changes", RATING_CHANGES, rating_changes, lambda: extend_rating_changes(listing, fresh, f"{scratch}/changes")),
                (f"{scratch}/silver", SILVER_LISTING, silver_listing, lambda: extend_silver_listing(spark, fresh, f"{scratch}/silver", f"{scratch}/counts"))):
            before = {(r.movie_id, r.date): r for r in spark.read.schema(schema).parquet(path).select(schema.names).collect()} if load > 1 else {}
            written = extend().collect()
            stored = spark.read.schema(schema).parquet(path).select(schema.names) if load or schema is SILVER_LISTING else spark.createDataFrame([], schema)
            assert normalize(stored.collect()) == normalize(whole(listing).select(schema.names).collect())
            if load > 1:
                after = {(r.movie_id, r.date): r for r in stored.collect()}
                changed = {k: "update" if k in before else "insert" for k, r in after.items() if normalize([r]) != normalize([before.get(k, ())])}
                assert {(r.movie_id, r.date): r.action for r in written} == changed
            assert extend().isEmpty()
