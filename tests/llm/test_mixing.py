"""Source shares of the mix come near targets that a plain loop computes."""

from __future__ import annotations

import random
from collections import Counter

from marquee.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), passes=3):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, rest = {}, set(order), sum(sizes.values())
    while open_:
        level = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > passes * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = passes * sizes[s]
            rest -= target[s]
        open_ -= full
    return target


def check(rows, docs):
    sizes, taken, longest = Counter(), Counter(), Counter()
    for r in rows:
        s = docs[r.doc_id]
        sizes[s] += r.size
        taken[s] += r.taken
        longest[s] = max(longest[s], r.size)
        assert r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size
    want = plain_targets(sizes)
    for r in rows:
        s = docs[r.doc_id]
        assert r.source_size == sizes[s] and abs(r.target - want[s]) < 1e-6 * max(1, want[s])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= longest[s], s
    assert sum(taken.values()) <= sum(sizes.values())


def test_shares_and_reruns(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 100)  # several buckets on few rows
    rng = random.Random(1)
    names = ["a", "b", "c", "é", "Z", None, ""]
    rows = [(i, rng.choices(names, (60, 10, 3, 9, 9, 9, 1))[0], rng.choice([None, 0, 1, 5, 40, 41, 300])) for i in range(3000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(5)
    run = lambda df: df.select("doc_id", "size", "mix.source_size", "mix.target", (df.size * df["mix.copies"]).alias("taken"))
    got = run(mixing.mix_sources(sized.fillna(0, "size"), "size", "mix")).collect()
    assert len(got) == 3000
    check(got, {i: s for i, s, _ in rows})
    again = run(mixing.mix_sources(sized.fillna(0, "size").repartition(3, "size"), "size", "mix")).collect()
    assert sorted(got) == sorted(again)


def test_stored_documents(spark, sf001):
    docs = {r.doc_id: r.source for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source").collect()}
    got = mixing.mix_report(spark, sf001).collect()
    assert len(got) == len(docs)
    check(got, docs)


def test_mixed_documents_keep_columns_and_repeat(spark):
    rows = [(i, "w " * (i % 4), "small" if i < 10 else "big", i) for i in range(200)] + [(5, "w w", None, 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    out = mixing.mix_documents(docs)
    assert out.columns == docs.columns
    counts = Counter(r.doc_id for r in out.where("source = 'small'").collect())
    assert max(counts.values()) <= 3
    assert mixing.mix_documents(docs.limit(0)).count() == 0
