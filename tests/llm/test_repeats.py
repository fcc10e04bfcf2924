"""Removed bytes equal those of a plain search for earlier strings."""

from __future__ import annotations

import random

import pytest

from marquee.llm import repeats


def plain(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            s = raw[i:i + 100]
            if s in seen:
                gone[i:i + 100] = b"\x01" * 100
            seen.add(s)
        out[doc] = (bytes(b for b, g in zip(raw, gone) if not g), sum(gone), len(bytes(gone).replace(b"\x00", b" ").split()))
    return out


@pytest.mark.parametrize("lane", [20_000, 2])
def test_equal_to_plain_search(spark, monkeypatch, lane):
    monkeypatch.setattr(repeats, "LANE_CONTEXTS", lane)
    rng = random.Random(6)
    some = lambda n: "".join(rng.choice("abcdefgé😀 \n") for _ in range(n))
    passages = [some(n) for n in (95, 99, 100, 101, 130, 200, 400)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 101, "x" * 350, "ab" * 300, "abc" * 90 + "x" * 120, some(3000)]
    for _ in range(60):
        texts.append("".join(rng.choice(passages) if rng.random() < 0.4 else some(rng.randrange(150)) for _ in range(rng.randrange(1, 8))))
    for _ in range(15):  # near copies
        old = list(texts[8])
        for _ in range(5):
            old[rng.randrange(len(old))] = rng.choice("abc")
        texts.append("".join(old[rng.randrange(40):]))
    texts += [texts[8]] * 5
    rng.shuffle(texts)
    rows = [(3 * i - 20, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (bytes(r["cut"].kept), r["cut"].n_removed, r["cut"].n_spans) for r in repeats.cut_repeats(docs, "cut").collect()}
    assert got == plain(rows)


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "y" * 60 + "z" * 60), (1, "y" * 60 + "z" * 60), (2, None), (None, "q")], "doc_id long, text string")
    got = [(r.doc_id or 0, r["cut"].n_removed) for r in repeats.cut_repeats(docs, "cut").collect()]
    assert sorted(got) == [(0, 0), (1, 0), (1, 0), (2, 0)]
    assert repeats.cut_repeats(docs.limit(0), "cut").collect() == []


def test_texts_without_repeats(spark):
    some = "".join(chr(0xe0 + i * i % 31) + str(i) for i in range(60))
    docs = spark.createDataFrame([(1, some, 5), (2, some, 6), (3, "new " + some + " end", 7), (4, None, 8)], "doc_id long, text string, cut int")
    out = repeats.drop_repeats(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == [(1, some, 5), (3, "new  end", 7), (4, None, 8)]


def test_cut_characters(spark):
    some = "".join(chr(0xe0 + i * i % 31) + str(i) for i in range(60))
    half = "é" + "a" * 99 + "b" * 60  # made up so that a repeat starts in the middle of its first character
    docs = spark.createDataFrame([(1, "è" + half[1:], 5), (2, half + " end", 6), (3, some, 7), (4, some, 8)], "doc_id long, text string, n int")
    out = repeats.drop_repeats(docs)
    assert sorted(map(tuple, out.collect())) == [(1, "è" + half[1:], 5), (2, "é end", 6), (3, some, 7)]
    # One function cuts the texts, once. Each further one would hold a Python process of its own in every task.
    assert out._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_texts_move_once(spark):
    some = "".join(chr(0xe0 + i * i % 31) + str(i) for i in range(60))
    docs = spark.createDataFrame([(1, some, 5), (2, some + " end", 6), (3, "new", 7), (None, "old", 8)], "doc_id long, text string, n int")
    out = repeats.drop_repeats(docs)
    assert sorted(map(tuple, out.where("doc_id IS NOT NULL").collect())) == [(1, some, 5), (2, " end", 6), (3, "new", 7)]
    # Each join shuffles all texts, and these copies would lie on disk together.
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
