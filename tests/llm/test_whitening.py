"""Whitened vectors equal those from a plain double-precision decomposition."""

from __future__ import annotations

import math

import numpy as np

from marquee.llm import whitening as W


def test_axes_with_close_and_equal_eigenvalues():
    rng = np.random.default_rng(4)
    q = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    for values in (np.arange(1, 41.0), np.repeat([5, 5 + 1e-9, 3, 1], 10), np.ones(40), np.r_[np.zeros(39), 7], np.logspace(0, -12, 40)):
        a = (q * values) @ q.T
        e, x = W.principal_axes((a + a.T) / 2)
        assert np.allclose(e, np.sort(values)[::-1], atol=1e-13 * values.max())
        assert np.abs(x.T @ x - np.eye(40)).max() < 1e-13
        assert np.abs(a @ x - x * e).max() < 1e-13 * values.max()


def test_equal_to_a_plain_decomposition(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 1] + 10
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(i, data[7].tolist(), "x") for i in range(300, 500)]
    bad = [(900, None, "x"), (901, [1.0] * 5 + [None], "x"), (902, [float("nan")] * 6, "x"), (903, [math.inf] * 6, "x"), (904, [], "x")]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, n string").repartition(7)
    got = W.whiten(df).collect()
    x = np.floor(256 * data).astype(int)
    centred = x - x.mean(0)
    e, u = np.linalg.eigh(centred.T @ centred / 300)
    want = centred @ u[:, ::-1] / np.sqrt(e[::-1])
    assert len(got) == 500 * 4
    signs = {r.component: np.sign(r.whitened * want[0, r.component - 1]) for r in got if r.vec_id == 0}
    for r in got:
        own = 7 if r.vec_id >= 300 else r.vec_id
        assert abs(r.whitened * signs[r.component] - want[own, r.component - 1]) < 1e-10
        assert r.n == 300 and r.deviation == sum((300 * int(c) - int(s)) ** 2 for c, s in zip(x[own], x.sum(0)))
        assert abs(r.explained - e[-r.component] / e.sum()) < 1e-12 and r.identity_error < 1e-10


def test_odd_tables(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0])], "vec_id long, embedding array<float>")
    assert W.whiten(df.limit(0)).collect() == [] and W.whiten(df.where("false")).columns[0] == "vec_id"
    rows = W.whiten(df).collect()  # the short vector reads as (1, 0)
    assert sorted((r.vec_id, r.component, abs(r.whitened) if r.whitened else None) for r in rows if r.component == 1) == [(1, 1, 1.0), (1, 1, 1.0), (2, 1, 1.0)]
    assert all(r.whitened is None for r in rows if r.component == 2)
    assert all(r.whitened is None and r.deviation == 0 for r in W.whiten(df.limit(1)).collect())
