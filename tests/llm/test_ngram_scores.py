"""Scores equal those of plain counts in dictionaries."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm import ngram_scores as N


def plain(rows):
    """``{doc_id: (n_tokens, n_known, train_tokens, base_score, score)}``"""
    texts = {i: [w.lower() for w in (t or "").split()] + [None] for i, t, _ in rows}
    taught = [texts[i] for i, _, teaches in rows if teaches]
    words = Counter(w for t in taught for w in t)
    pairs = Counter(p for t in taught for p in zip([None, *t], t))
    total, alone = sum(words.values()), lambda w: (words[w] + 1) / (sum(words.values()) + len(words) + 1)
    after = lambda u, w: (pairs[u, w] + N.PRIOR * alone(w)) / (words[u] + N.PRIOR)
    return {i: (len(t), sum(words[w] > 0 for w in t), total, sum(log10(alone(w)) for w in t),
                sum(log10(after(u, w)) for u, w in zip([None, *t], t))) for i, t in texts.items()}


@pytest.mark.parametrize("shard_tokens", [3_000_000, 500])
def test_equal_to_plain_counts(spark, monkeypatch, shard_tokens):
    monkeypatch.setattr(N, "SHARD_TOKENS", shard_tokens)
    rng = random.Random(3)
    names = [chr(97 + i % 26) * (1 + i // 26) for i in range(300)]
    text = lambda: " ".join("the" if rng.random() < 0.4 else names[int(rng.paretovariate(0.7)) % 300] for _ in range(rng.randrange(200)))
    rows = [(i, text(), i % 5 > 0) for i in range(200)] + [(900, None, True), (901, "", None), (902, "New WORD " + "x" * 5000, False)]
    df = spark.createDataFrame(rows, "doc_id long, text string, words boolean").repartition(7)
    got, want = N.score_texts(df, F.col("words")).collect(), plain(rows)
    assert sorted(r.doc_id for r in got) == sorted(want)
    for r in got:
        n_tokens, n_known, total, base, score = want[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n_tokens, n_known, total)
        assert abs(r.base_score - base) < 1e-9 * n_tokens and abs(r.score - score) <= n_tokens * 2 / N.STEPS


def test_no_training_texts_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in N.score_texts(df, F.lit(False)).collect()] == [(1, 3, 0, 0, 0.0, 0.0)] * 2
    assert N.score_texts(df.limit(0), F.lit(True)).collect() == []


def test_a_slice_asks_all_shards_at_once():
    texts = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "teaches": [True, False], "text": [" ".join(map(str, range(3000))), "1 2 x"]})
    home, = N.slices_of([texts])
    questions, = N.pair_questions([home], 50, np.zeros(0, np.uint64))
    assert questions.column("shard").to_pylist() == list(range(50))
    assert sum(len(b) for b in questions.column("seconds").to_pylist()) == 4 * 3004


def test_monotone_sequence():
    rng = np.random.default_rng(1)
    for values in ([0], [0, 0, 0], [5, 5, 900], np.sort(rng.integers(0, 10**6, 5000)), np.sort(rng.integers(0, 70, 5000))):
        values = np.array(values)
        at = rng.integers(0, len(values), 3000)
        assert (N.Monotone(values)[at] == values[at]).all()
