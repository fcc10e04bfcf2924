"""Ids equal the SentencePiece library's own, for merges and for unigram scores."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from marquee.llm import pieces

ODD = [None, "", " ", "  two  spaces ", "\n\n a\nb", "▁a ▁ b", "naïve 😀 ﬁ \t x", "a" * 5000, "<s> </s> <0x0A>", "\x00", "ab́"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


def test_equal_to_the_library_on_documents(spark, sf0001, model):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-i - 1, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in docs.union(odd).collect()}
    own = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in pieces.tokenize_documents(docs.union(odd), model).collect():
        text = texts[r.doc_id]
        assert r.tokens == (None if text is None else own.encode(text)), text
        assert r.restored == (None if text is None else True) or text == ODD[5]  # marks in a text read as spaces
        assert r.n_tokens == (None if text is None else len(r.tokens))


def test_unigram_scores_give_the_best_path():
    rng = random.Random(2)
    names = sorted({"".join(rng.choice("abc") for _ in range(rng.randrange(1, 5))) for _ in range(40)} | set("abc▁"))
    scores = {n: -rng.random() * 9 for n in names}
    table = pieces.PieceTable({n: i for i, n in enumerate(names)}, scores, [], 99, False, [n.encode() for n in names])

    def best(word):
        return max([scores[word[:k]] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in scores], default=-1e9) if word else 0.0
    words = sorted({"▁" + "".join(rng.choice("abc") for _ in range(rng.randrange(9))) for _ in range(200)})
    ids, starts, counts = pieces.encode_distinct(table, pa.array(words))
    together = {w: tuple(ids[s:s + n]) for w, s, n in zip(words, starts, counts)}
    for found in (pieces.encode_words(table, words), together):
        for word in words:
            assert "".join(names[i] for i in found[word]) == word
            assert abs(sum(scores[names[i]] for i in found[word]) - best(word)) < 1e-9


def test_pieces_that_may_stand_side_by_side():
    rng = random.Random(6)
    for _ in range(40):
        names = list({"".join(rng.choice("ab" if rng.random() < 0.5 else "abc") for _ in range(rng.randrange(1, 7))) for _ in range(25)} | set("ab"))
        rng.shuffle(names)
        scores = {n: -float(i) for i, n in enumerate(names)}
        joints = pieces.Joints(scores)
        for x, i in joints.symbols.items():
            whole = pieces.merged(x, scores) == [x]
            others = [(y, j) for y, j in joints.symbols.items()]
            got = joints.fit(np.full(len(others), i), np.array([j for _, j in others]))
            assert not whole or got.tolist() == [pieces.merged(x + y, scores) == [x, y] for y, _ in others]


def test_empty_table(spark, model):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.tokenize_documents(docs, model).collect() == []
