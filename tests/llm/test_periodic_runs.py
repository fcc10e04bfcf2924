"""Runs equal those of a plain search over all stretches."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa

from marquee.llm import periodic_runs as R


def plain_runs(words):
    """Every maximal stretch with its shortest period, one period after another."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(24, 3 * p):
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    """Random words with repeated stretches, also nested and next to each other."""
    rng = random.Random(5)
    texts = [None, "", " \n ", "a", "a " * 23, "a " * 24, " ".join("ab" * 500), ("a b " * 12 + "c ") * 5, "x y z " * 7 + "x"]
    for _ in range(150):
        words = []
        while len(words) < rng.randrange(1, 400):
            unit = [rng.choice("abcdé") for _ in range(rng.choice([1, 2, 3, 5, 9, 30]))]
            words += (unit * rng.randrange(1, 12))[:rng.randrange(1, 200)]
        texts.append(" ".join(words))
    return texts


def test_equal_to_a_plain_search(spark):
    texts = made_up_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.f for r in df.select("doc_id", R.find_runs("text").alias("f")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = plain_runs(words)
        assert [tuple(r) for r in got[i].runs] == sorted(want, key=lambda r: (r[0], r[2])), text
        assert got[i].collapsed == collapsed(words, want)


def test_agreement_of_any_two_places():
    rng = np.random.default_rng(3)
    for size, alphabet in ((2, 1), (60, 1), (300, 2), (300, 4)):
        s = np.concatenate([[98], rng.integers(0, alphabet, size), [99]])
        left, right = map(np.ravel, np.meshgrid(np.arange(len(s)), np.arange(len(s))))
        left, right = left[left != right], right[left != right]

        def plain(s, a, b):
            k = 0
            while max(a, b) + k < len(s) and s[a + k] == s[b + k]:
                k += 1
            return k
        levels = R.compress(s)
        assert R.agreement(levels, left, right).tolist() == [plain(s, a, b) for a, b in zip(left, right)]
        assert R.agreement(R.mirrored(levels), left, right).tolist() == [plain(s[::-1], a, b) for a, b in zip(left, right)]


def test_phrases_that_return_only_once():
    phrase = " ".join(map(str, range(40)))
    for gap in range(30):
        text = f"{phrase} {'- ' * gap}{phrase}"
        want = ({"runs": [], "collapsed": text} if gap < 24 else
                {"runs": [{"start": 40, "length": gap, "period": 1}], "collapsed": f"{phrase} - {phrase}"})
        assert R.runs_in_texts(pa.array([text] * 3)).to_pylist() == [want] * 3


def test_long_text_of_one_word():
    runs = R.runs_in_texts(pa.array(["no " * 300_000])).to_pylist()[0]
    assert runs == {"runs": [{"start": 0, "length": 300_000, "period": 1}], "collapsed": "no"}


def test_report(spark):
    df = spark.createDataFrame([(1, "a b c " * 20, 0), (2, None, 1), (2, None, 1)], "doc_id long, text string, start int")
    rows = {r.doc_id: r for r in R.run_report(df).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(rows[1]) == (1, 1, 0, 60, 3, 20_000, digest("0,60,3\n"), digest("a b c"))
    assert tuple(rows[2]) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert R.run_report(df.limit(0)).collect() == [] and R.run_report(df).count() == 3
