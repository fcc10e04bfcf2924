"""Quantiles of all days up to each one equal numpy's, whatever the values."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.operators.as_of import quantiles_as_of


@pytest.mark.parametrize("buckets", [2, 512])
def test_equals_a_plain_loop(spark, buckets):
    rng = np.random.default_rng(3)
    rows = [(f"d{rng.integers(12):02d}", float(v)) for v in
            np.concatenate([np.zeros(60), rng.normal(size=60), rng.normal(size=20) * 1e-9, [1e300, -1e300, 5.0, 5.0]])]
    df = spark.createDataFrame(rows + [(None, 1.0), ("d00", None)], "day string, v double")
    got = {r.day: r for r in quantiles_as_of(df, "day", "v", buckets=buckets).collect()}
    assert set(got) == {d for d, _ in rows}
    for day, r in got.items():
        past = [v for d, v in rows if d <= day]
        assert r.n == len(past)
        np.testing.assert_allclose([r.q1, r.q2, r.q3], np.quantile(past, [0.25, 0.5, 0.75]), rtol=1e-12)


def test_empty_table(spark):
    assert quantiles_as_of(spark.createDataFrame([], "day string, v double"), "day", "v").isEmpty()
