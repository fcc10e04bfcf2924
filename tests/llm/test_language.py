"""Held-out accuracy, and probabilities that add up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from marquee.llm import language


def test_held_out_accuracy(spark, sf001):
    truth = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = language.document_languages(spark, sf001).collect()
    assert len(rows) == len(truth)
    tested = [r for r in rows if r.held_out and truth[r.doc_id].lang and len(truth[r.doc_id].text or "") > 40]
    assert len(tested) > 150
    assert sum(r.lang_pred == truth[r.doc_id].lang for r in tested) >= 0.98 * len(tested)
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.accepted for r in tested) >= 0.95 * len(tested)


def test_model_is_a_distribution_and_cost_covers_the_whole_text():
    points, _ = language.symbols(["abab cab", "bca"])
    grams, n = np.unique(language.windows(points), axis=0, return_counts=True)
    model = language.train(grams, n.astype(float))
    chars = np.array(sorted(set(points.tolist())), np.uint32)
    for context in ("   ", "aba", "zzz", "b c"):
        rows = np.array([[*map(ord, context), c] for c in chars], np.uint32)
        assert 0.9 < (2.0 ** -language.bits(model, rows)).sum() <= 1.0 + 1e-9
    whole, = language.costs(pa.array(["ab" * 9 + "zq"]), [model]).to_pylist()
    points, sizes = language.symbols(["ab" * 9 + "zq"])
    assert abs(whole[0] - language.bits(model, language.windows(points)).mean()) < 1e-9 and sizes[0] == 23


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " 12 !? "), (4, "x"), (5, "Der Hund und die Katze " * 50), (6, "中文 text"), (7, "\x00é")]
    docs = spark.createDataFrame([(i + 10 * k, t, "de" if i != 6 else None, k) for k in range(3) for i, t in rows],
                                 "doc_id long, text string, lang string, rank int")
    got = {r.doc_id: r for r in language.identify(docs, *language.train_models(docs)).collect()}
    assert [got[i].lang_pred for i in range(1, 8)] == ["und"] * 3 + ["de"] * 4
    assert not got[1].accepted and got[1].score == 0
    none = language.identify(docs, *language.train_models(docs.limit(0))).collect()
    assert {r.lang_pred for r in none} == {"und"} and len(none) == len(rows) * 3
