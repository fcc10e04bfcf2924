"""The corpus build over stored documents and a few made-up ones: every stage's decision takes effect."""

from __future__ import annotations

import random
from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline
from marquee.session import checkpoint_dir
from marquee.sources.sinks import materialize


def test_all_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    # New texts from the shuffled words of good stored ones, so that they look as good.
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality = '1'")
    like = (docs.where("lang = 'en' AND length(text) BETWEEN 1500 AND 4000").join(labels.select("doc_id"), "doc_id", "left_semi")
            .orderBy("doc_id").limit(4).collect())
    rng = random.Random(4)
    good, one, two, passage = (" ".join(rng.sample(r.text.split(), len(r.text.split()))) for r in like)
    passage = passage[:400]
    added = {-9: good, -8: good + " End", -7: "buy now " * 100, -6: None, -5: f"{one}\n{passage}", -4: f"{two}\n{passage}"}
    planted = spark.createDataFrame([tuple((like[0].asDict() | {"doc_id": i, "text": t})[c] for c in docs.columns) for i, t in added.items()], docs.schema)
    left = [materialize(docs.union(planted))]
    for _, stage in corpus_pipeline.STAGES:
        left.append(materialize(stage(spark, left[-1], sf001)))
    assert all(d.columns == docs.columns for d in left[:-1])
    texts = [{r.doc_id: r.text for r in d.where("doc_id < 0").select("doc_id", "text").collect()} for d in left[:-1]]
    assert set(texts[1]) == {-9, -8, -5, -4}  # repeated words and missing text go
    assert set(texts[2]) == {-9, -5, -4}  # one of the near copies stays
    assert passage in texts[3][-5] and passage not in texts[3][-4] and two[:200] in texts[3][-4]
    ids = [{r.doc_id for r in d.select("doc_id").collect()} for d in left]
    assert all(after <= before for before, after in zip(ids, ids[1:])) and ids[-1] == ids[-2] and len(ids[1]) > len(ids[0]) / 2
    assert left[-1].count() == left[-2].count() > 0


def test_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sf0001))
        assert docs.isEmpty()


def test_earlier_stages_are_deleted(spark, sf0001, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(str(i), lambda spark, docs, tables: docs.select("doc_id")) for i in range(4)])
    folder = Path(urlparse(checkpoint_dir(spark)).path)
    before = set(folder.glob("*"))
    out = corpus_pipeline.run(spark, sf0001)
    assert len(set(folder.glob("*")) - before) == 1
    assert out.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
