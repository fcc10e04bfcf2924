"""The long-run model is measured on held-out films: area under the ROC curve."""

from __future__ import annotations

import pandas as pd

from marquee.plans.prediction import long_run_examples, predict_long_run
from marquee.sources.tables import load


def roc_auc(labels, scores) -> float:
    """Rank-based area under the ROC curve; tied scores count half."""
    y = pd.Series(labels).astype(bool).to_numpy()
    r = pd.Series(scores).rank().to_numpy()
    pos, neg = y.sum(), len(y) - y.sum()
    return (r[y].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_roc_auc_helper():
    assert roc_auc([0, 0, 1, 1], [0.1, 0.2, 0.3, 0.4]) == 1.0
    assert roc_auc([0, 1], [0.5, 0.5]) == 0.5


def test_predictions_rank_long_runs_above_short_ones(spark, sf001):
    pred = predict_long_run(spark, sf001)
    assert pred.columns == ["movie_id", "prob"]
    labels = long_run_examples(load(spark, sf001, "listing_history"), load(spark, sf001, "detail_history"))
    joined = pred.join(labels.select("movie_id", "label", "first_date"), "movie_id").toPandas()
    assert joined["first_date"].between("2024-01-01", "2024-09-30").all()
    assert joined["prob"].between(0.0, 1.0).all()
    assert pred.select("movie_id").distinct().count() == pred.count()
    assert roc_auc(joined["label"], joined["prob"]) >= 0.70


def test_first_run_label_uses_loaded_days(spark):
    # Film 1 is listed on three loaded days with an unloaded day in between, so its first run
    # spans all three; film 2 skips a loaded day, which ends its first run.
    rows = [(1, "2024-01-01"), (1, "2024-01-02"), (1, "2024-01-04"),
            (2, "2024-01-01"), (2, "2024-01-04"), (3, "2024-01-02")]
    listing = spark.createDataFrame(
        [(m, "t", 5.0, 1, 1.0, d, 1, i) for i, (m, d) in enumerate(rows)],
        "movie_id long, title string, vote_average double, vote_count long, popularity double, date string, _load_id long, _pos int")
    details = spark.createDataFrame(
        [(m, "t", 90, 1, [(1, "g")], "", "", [], "en", [], "2024-01-01") for m in (1, 2, 3)],
        "movie_id long, title string, runtime long, budget long, genres array<struct<id:long,name:string>>, imdb_id string,"
        " homepage string, origin_countries array<string>, original_language string,"
        " production_companies array<struct<id:long,name:string>>, release_date string")
    ex = long_run_examples(listing, details).select("movie_id", "first_date").orderBy("movie_id").collect()
    assert [(r.movie_id, r.first_date) for r in ex] == [(1, "2024-01-01"), (2, "2024-01-01"), (3, "2024-01-02")]
    from marquee.operators.runs import listing_runs
    runs = {(r.movie_id, r.run_no): r.days for r in listing_runs(listing).collect()}
    assert runs[(1, 1)] == 3 and runs[(2, 1)] == 1 and runs[(2, 2)] == 1


def test_no_training_films_gives_neutral_scores(spark, sf001):
    from marquee.plans.prediction import predict_long_run_from
    listing = load(spark, sf001, "listing_history")
    details = load(spark, sf001, "detail_history")
    pred = predict_long_run_from(listing, details, train_before="2000-01-01")
    probs = {r.prob for r in pred.collect()}
    assert probs == {0.5}
