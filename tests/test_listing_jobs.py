"""Silver listing: cleaning, first-row dedup, interpolated quartiles, right-closed labels, the
whole-table rebuild and the relabelling a new day can cause."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators.quantiles import exact_quantile_values, grouped_exact_quantiles
from marquee.plans import listing as L
from marquee.schemas import BRONZE_LISTING, SILVER_LISTING
from marquee.sources.sinks import append_snapshot
from marquee.sources.tables import load

# Made-up two-day listing: (date, _load_id, _pos, id, title, vote_average, vote_count, popularity)
DAY1 = [("2024-01-01", 1, 0, 1, "A", 8.0, 100, 10.5),
        ("2024-01-01", 1, 1, 2, None, None, None, None),
        ("2024-01-01", 1, 2, 1, "A-dup", 1.0, 1, 1.0),
        ("2024-01-01", 1, 3, None, "X", 9.9, 1, 1.0),
        ("2024-01-01", 1, 4, 3, "C", 6.0, 30, 3.0)]
DAY2 = [("2024-01-02", 2, 0, 1, "A", 7.0, 120, 9.0),
        ("2024-01-02", 2, 1, 4, "D", 9.0, 5, 2.0)]


def bronze(spark, rows):
    return spark.createDataFrame(
        [(m, t, va, vc, p, d, lid, pos) for d, lid, pos, m, t, va, vc, p in rows], BRONZE_LISTING)


def labels(df):
    return {(r.movie_id, r.date): r.rating_category for r in df.collect()}


def test_first_day_labels_and_defaults(spark):
    silver = L.silver_listing(bronze(spark, DAY1))
    assert silver.schema == SILVER_LISTING
    assert labels(silver) == {(1, "2024-01-01"): "Excelente", (2, "2024-01-01"): "Mala", (3, "2024-01-01"): "Regular"}
    row = silver.where("movie_id = 2").first()
    assert (row.title, row.vote_average, row.vote_count, row.popularity) == ("Sin título", 0.0, 0, 0.0)
    assert silver.where("movie_id = 1").first().title == "A"


def test_second_day_relabels_old_rows(spark):
    silver = L.silver_listing(bronze(spark, DAY1 + DAY2))
    assert labels(silver) == {(1, "2024-01-01"): "Buena", (2, "2024-01-01"): "Mala", (3, "2024-01-01"): "Mala",
                              (1, "2024-01-02"): "Regular", (4, "2024-01-02"): "Excelente"}


def test_reloading_a_day_doubles_bronze_but_not_silver(spark):
    twice = DAY1 + [(d, 9, p, m, t, va, vc, pop) for d, _, p, m, t, va, vc, pop in DAY1]
    assert labels(L.silver_listing(bronze(spark, twice))) == labels(L.silver_listing(bronze(spark, DAY1)))


def test_nan_counts_as_missing(spark):
    rows = [("2024-01-01", 1, 0, 1, "A", float("nan"), 1, float("nan"))]
    r = L.silver_listing(bronze(spark, rows)).first()
    assert (r.vote_average, r.popularity) == (0.0, 0.0)


@pytest.mark.parametrize("values, expected", [
    ([0, 5, 6, 7, 8, 9], [5.25, 6.5, 7.75]),
    ([3.0, 6.0, 8.0], [4.5, 6.0, 7.0]),
    ([7.0], [7.0, 7.0, 7.0]),
])
def test_interpolated_quartiles(spark, values, expected):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    qs, n = exact_quantile_values(df, "v")
    assert n == len(values)
    assert qs == pytest.approx(expected)


def test_quartiles_agree_with_brute_force_on_many_buckets(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    # Heavy ties plus a long tail, so ranks straddle bucket borders.
    values = np.concatenate([rng.integers(0, 5, 3000).astype(float), rng.exponential(50.0, 2000)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    qs, n = exact_quantile_values(df, "v", probs=(0.1, 0.25, 0.5, 0.75, 0.99), buckets=16)
    assert n == len(values)
    assert qs == pytest.approx(list(np.quantile(values, [0.1, 0.25, 0.5, 0.75, 0.99])), rel=1e-12)


def test_empty_input_gives_no_rows_and_null_quartiles(spark):
    empty = spark.createDataFrame([], BRONZE_LISTING)
    assert L.silver_listing(empty).count() == 0
    assert exact_quantile_values(empty, "vote_average") == ([None, None, None], 0)


def test_equal_quartiles_lowest_label_wins(spark):
    rows = [("2024-01-01", 1, i, i, "t", v, 1, 1.0) for i, v in enumerate([0.0, 0.0, 0.0, 0.0, 7.0])]
    got = sorted(r.rating_category for r in L.silver_listing(bronze(spark, rows)).collect())
    assert got == ["Excelente", "Mala", "Mala", "Mala", "Mala"]


def test_grouped_quartiles_spread_over_buckets_match_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(5)
    groups = {"hot": np.concatenate([rng.integers(0, 3, 500).astype(float), rng.normal(5, 2, 1500)]),
              "cold": rng.exponential(2.0, 40)}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g string, v double")
    got = {r.g: r for r in grouped_exact_quantiles(df, ["g"], "v", probs=(0.05, 0.5, 0.95),
                                                   names=("a", "b", "c"), buckets=8).collect()}
    for g, vs in groups.items():
        assert got[g].n == len(vs)
        assert [got[g].a, got[g].b, got[g].c] == pytest.approx(list(np.quantile(vs, [0.05, 0.5, 0.95])), rel=1e-12)


def test_grouped_quartiles_match_numpy(spark):
    import numpy as np
    rows = [("a", 1.0), ("a", 2.0), ("a", 4.0), ("a", 4.0), ("b", 3.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.q1, r.q2, r.q3) for r in grouped_exact_quantiles(df, ["g"], "v").collect()}
    assert got["a"][0] == 4 and list(got["a"][1:]) == pytest.approx(list(np.quantile([1, 2, 4, 4], [0.25, 0.5, 0.75])))
    assert got["b"] == (1, 3.0, 3.0, 3.0)


def test_write_job_overwrites_whole_table_partitioned_by_date(spark, scratch):
    bronze_path, silver_path = f"{scratch}/bronze", f"{scratch}/silver"
    assert append_snapshot(bronze(spark, DAY1), bronze_path, BRONZE_LISTING)
    L.write_silver_listing(spark, bronze_path, silver_path)
    first = spark.read.schema(SILVER_LISTING).parquet(silver_path)
    assert first.count() == 3
    assert append_snapshot(bronze(spark, DAY2), bronze_path, BRONZE_LISTING)
    L.write_silver_listing(spark, bronze_path, silver_path)
    again = spark.read.schema(SILVER_LISTING).parquet(silver_path)
    assert labels(again) == labels(L.silver_listing(bronze(spark, DAY1 + DAY2)))
    import os
    assert sorted(n for n in os.listdir(silver_path) if n.startswith("date=")) == ["date=2024-01-01", "date=2024-01-02"]


def test_empty_batch_writes_nothing(spark, scratch):
    assert not append_snapshot(spark.createDataFrame([], BRONZE_LISTING), f"{scratch}/b", BRONZE_LISTING)
    import os
    assert not os.path.exists(f"{scratch}/b")


def test_relabelled_rows_on_a_new_day(spark):
    d = bronze(spark, DAY1 + DAY2)
    clean = L.clean_listing(d)
    newest = "2024-01-02"
    before = clean.where(F.col("date") < newest)
    b = labels(before.withColumn("rating_category", L.label(L.quartile_edges(before)[0])))
    a = labels(clean.withColumn("rating_category", L.label(L.quartile_edges(clean)[0])))
    changed = {k for k in b if b[k] != a[k]}
    assert changed == {(1, "2024-01-01"), (3, "2024-01-01")}


def test_rating_trend_slope_matches_least_squares(spark, scratch):
    import os
    import numpy as np
    from marquee.plans.history import rating_trend_per_run
    # Film 1 runs three loaded days with ratings 5, 6, 8 then returns after a gap; film 2 gives
    # the loaded days in between; a NaN rating is skipped.
    rows = [("2024-01-01", 1, 0, 1, "A", 5.0, 1, 1.0), ("2024-01-02", 1, 0, 1, "A", 6.0, 1, 1.0),
            ("2024-01-03", 1, 0, 1, "A", 8.0, 1, 1.0), ("2024-01-04", 1, 0, 2, "B", 1.0, 1, 1.0),
            ("2024-01-05", 1, 0, 1, "A", float("nan"), 1, 1.0), ("2024-01-06", 1, 0, 1, "A", 7.0, 1, 1.0)]
    folder = os.path.join(scratch, "t")
    bronze(spark, rows).write.parquet(os.path.join(folder, "listing_history.parquet"))
    got = {(r.movie_id, r.run_no): r for r in rating_trend_per_run(spark, folder).collect()}
    first = got[(1, 1)]
    assert (first.days, first.rated_days, first.first_rating, first.last_rating) == (3, 3, 5.0, 8.0)
    assert first.slope == pytest.approx(np.polyfit([1, 2, 3], [5.0, 6.0, 8.0], 1)[0])
    second = got[(1, 2)]
    assert (second.run_start, second.run_end, second.rated_days, second.slope) == ("2024-01-05", "2024-01-06", 1, None)


def test_concentrated_values_are_narrowed_down(spark):
    import numpy as np
    rng = np.random.default_rng(11)
    # Outliers stretch the range so that almost every value falls in the first bucket.
    values = np.concatenate([5.0 + rng.random(3000) * 1e-6, [1e12, -1e12, 3e11]])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    qs, n = exact_quantile_values(df, "v", probs=(0.01, 0.5, 0.99), buckets=64)
    assert n == len(values)
    assert qs == pytest.approx(list(np.quantile(values, [0.01, 0.5, 0.99])), rel=1e-15)


def test_quantiles_of_values_at_the_ends_of_the_double_range(spark):
    tiny, inf = 5e-324, float("inf")
    for values in ([0.0, tiny, tiny], [-inf, 1.0, 2.0, 3.0, inf], [1.0, 2.0, 3.0, 4.0, float("nan")], [7.0] * 4, [-1e308, 0.5, 1e308]):
        df = spark.createDataFrame([(v,) for v in values], "v double")
        (middle,), n = exact_quantile_values(df, "v", probs=(0.5,), buckets=4)
        assert (middle, n) == (sorted(values)[(len(values) - 1) // 2], len(values))


def test_cleaning_is_dealt_by_the_rows_of_the_history(spark, sf0001, monkeypatch):
    told = []
    monkeypatch.setattr(L, "materialize", lambda df, rows=0: (told.append(rows), df)[1])
    bronze = load(spark, sf0001, "listing_history")
    L.silver_listing(bronze)
    assert told == [bronze.count()]
