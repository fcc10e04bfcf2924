"""Components equal those of all pairs, compared one by one."""

from __future__ import annotations

import random
import re

import pytest

from marquee.llm import near_duplicates


def plain(rows, words, percent):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = frozenset(tuple(w[k:k + words]) for k in range(len(w) - words + 1)) or frozenset([tuple(w)] if w else [])
    label = {i: i for i in sets}
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            x, y = sets[a], sets[b]
            if x and y and label[a] != label[b] and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {(i, len(sets[i]), label[i]) for i in ids}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (2, 60)])
def test_equal_to_all_pairs(spark, monkeypatch, words, percent):
    monkeypatch.setattr(near_duplicates, "BLOCK_TOKENS", 300)
    monkeypatch.setattr(near_duplicates, "BLOCKS_PER_TASK", 2)
    rng = random.Random(words)
    word = lambda: rng.choice(["a", "B", "é", "cc", "D1", "x", "yy", "z."]) + str(rng.randrange(40))
    rows, passage = [None, "", " \n", "one", "ONE", "one two", "one  two\n", "É", "é"], [word() for _ in range(60)]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([4, 8, 20, 60, 150]))]
        for _ in range(rng.randrange(1, 10)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 12)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(rng.choice([" ", "\t"]).join(copy))
    rows += [" ".join(passage + [word() for _ in range(rng.randrange(4, 14))]) for _ in range(60)]  # a common passage
    rows += [rows[-1]] * 30 + ["w " * 20_000]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert set(map(tuple, near_duplicates.near_duplicates(docs, words, percent).collect())) == plain(rows, words, percent)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(1, text, 0), (2, text + " end", 0), (3, "other words", 0), (3, "other words", 0), (4, None, 0), (5, "", 0)],
                                 "doc_id long, text string, node int")
    out = near_duplicates.drop_near_duplicates(docs)
    assert out.columns == docs.columns and sorted(r.doc_id for r in out.collect()) == [1, 3, 4, 5]
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).collect() == []


def test_rows_without_an_id_and_different_texts_of_one_id_stay(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(None, text), (None, text), (1, text), (1, text + " end"), (1, "other words"), (1, "OTHER words"), (2, text), (2, "more"), (3, ""), (3, "")]
    out = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id or 0 for r in out) == [0, 0, 1, 1, 2, 3, 3]
    assert {r.text for r in out if r.doc_id == 2} == {"more"}
