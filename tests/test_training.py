"""Laws of the training-set preparation and sanity of the learners."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import compare
from tickwise.operators import  prep
from tickwise.plans import scores, training
from tickwise.plans.bars import curated_bars
from tickwise.plans.indicators import build_feature_matrix


def _feature_rows(spark, n_per_class, ticker="T", shift=0.0):
    rows = []
    rng = np.random.default_rng(7)
    day = dt.date(2020, 1, 1)
    for c, n in enumerate(n_per_class):
        for i in range(n):
            x = (rng.normal(size=24) + 3.0 * c + shift).tolist()
            rows.append((ticker, day, c, x))
            day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "ticker string, bar_date date, target int, features array<double>")


def test_stratified_split_quota_law(spark):
    rows = _feature_rows(spark, [37, 11, 5, 1]).withColumn(
        "target", F.when(F.col("target") == 3, F.lit(2)).otherwise(F.col("target"))
    )
    rows = rows.unionByName(_feature_rows(spark, [1], ticker="U"))
    out = prep.stratified_split(rows)
    counts = {(r.ticker, r.target, r.split): r["count"] for r in out.groupBy("ticker", "target", "split").count().collect()}
    n = 54
    t = math.ceil(0.2 * n)
    for c, n_c in [(0, 37), (1, 11), (2, 6)]:
        share = t * n_c / n
        assert counts.get(("T", c, "test"), 0) in (math.floor(share), math.ceil(share))
    assert counts.get(("U", 0, "test"), 0) == 0
    again = {(r.ticker, r.bar_date, r.split) for r in prep.stratified_split(rows.repartition(5)).collect()}
    assert again == {(r.ticker, r.bar_date, r.split) for r in out.collect()}


def test_standardize_law(spark):
    rows = _feature_rows(spark, [30, 20, 10]).withColumn(
        "split", F.when(F.dayofmonth("bar_date") % 5 == 0, "test").otherwise("train")
    )
    z = prep.standardize(rows, prep.scaler_stats(rows)).where("split = 'train'")
    x = np.stack([np.array(r.features) for r in z.collect()])
    assert np.allclose(x.mean(axis=0), 0.0, atol=1e-9)
    assert np.allclose(x.std(axis=0), 1.0, atol=1e-9)


def test_smote_balances_and_keeps_singletons(spark):
    rows = _feature_rows(spark, [40, 12, 3]).unionByName(_feature_rows(spark, [9, 1], ticker="U"))
    out = prep.smote(rows)
    counts = {(r.ticker, r.target): r["count"] for r in out.groupBy("ticker", "target").count().collect()}
    assert counts == {("T", 0): 40, ("T", 1): 40, ("T", 2): 40, ("U", 0): 9, ("U", 1): 1}
    real = out.where(~F.col("synthetic")).count()
    assert real == rows.count()
    first = sorted((r.ticker, r.target, tuple(r.features)) for r in out.where("synthetic").collect())
    second = sorted((r.ticker, r.target, tuple(r.features)) for r in prep.smote(rows.repartition(3)).where(
        "synthetic").collect())
    assert first == second


def test_nearest_matches_brute_force():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 24))
    got = prep.nearest(x, 5, block=64)
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    np.fill_diagonal(d, np.inf)
    want = np.argsort(d, axis=1, kind="stable")[:, :5]
    assert (np.sort(got, axis=1) == np.sort(want, axis=1)).all()


def test_scaler_statistics_rows(spark):
    root = compare.data_dir("sf0.01")
    out = training.scaler_statistics(spark, root)
    per = out.groupBy("ticker").agg(F.count("*").alias("n"), F.min("scale").alias("s")).collect()
    assert per and all(r.n == 24 and r.s > 0 for r in per)


@pytest.mark.parametrize("job", ["knn_classify", "adaboost", "decision_tree"])
def test_learner_jobs_score_every_test_row(spark, job):
    root = compare.data_dir("sf0.01")
    out = getattr(training, job)(spark, root)
    test = training.standardize_features(spark, root).where("split = 'test'")
    assert out.count() == test.count() > 0


def test_every_ticker_with_held_out_bars_is_trained(spark):
    z = training._own_split(spark, compare.data_dir("sf0.001")).checkpoint()
    want = {r.ticker for r in z.where("split = 'test'").select("ticker").collect()}
    found = training.held_out_board(z, ["decision_tree", "knn"]).collect()
    assert {(r.ticker, r.model) for r in found} == {(t, m) for t in want for m in ("decision_tree", "knn", "ensemble")}
    assert len(want) > 10


def test_history_holds_every_complete_bar_of_tickers_with_a_best_model(spark):
    root = compare.data_dir("sf0.01")
    best = {r.ticker: r.model for r in scores.best_model(spark, root).where("not include_ensemble").collect()}
    want = {(r.ticker, r.bar_date, best[r.ticker]) for r in build_feature_matrix(spark, root).select("ticker", "bar_date").collect() if r.ticker in best}
    found = [(r.ticker, r.bar_date, r.model) for r in training.score_history(spark, root).collect()]
    assert len(found) == len(set(found)) > 0
    assert set(found) == want


def test_later_bars_are_scored_without_a_fit(spark, tmp_path, monkeypatch):
    bars = curated_bars(spark, compare.data_dir("sf0.01")).where("ticker = 'ZKO=F'").checkpoint()
    old = bars.where("bar_date < '2012-01-01'")
    training.train_and_store(old, str(tmp_path), ["decision_tree", "knn"])
    monkeypatch.setattr(training, "store_models", None)
    first = {(r.bar_date, r.model): r for r in training.score_bars(old, str(tmp_path), ["decision_tree", "knn"]).collect()}
    later = {(r.bar_date, r.model): r for r in training.score_bars(bars, str(tmp_path), ["decision_tree", "knn"]).collect()}
    assert len(later) > len(first) > 0
    assert {k: later[k].probability for k in first} == {k: r.probability for k, r in first.items()}
    assert all(r.split == "test" for k, r in later.items() if k not in first)


def _two_tickers(spark):
    rows = _feature_rows(spark, [40, 30, 20]).unionByName(_feature_rows(spark, [20, 30, 40], ticker="U", shift=0.5))
    noisy = F.transform("features", lambda x: x * F.lit(0.3) + F.sin(x * 50))
    return rows.withColumn("features", noisy).withColumn("synthetic", F.lit(False)).checkpoint()


def test_pooled_models_judge_every_ticker(spark):
    z = training._own_split(spark, compare.data_dir("sf0.001")).checkpoint()
    want = {r.ticker for r in z.where("split = 'test'").select("ticker").collect()}
    found = training.held_out_board(z, ["decision_tree", "knn"], pooled=True).collect()
    assert {(r.ticker, r.model) for r in found} == {(t, m) for t in want for m in ("decision_tree", "knn", "ensemble")}


def test_split_computes_the_features_once(spark):
    """Counting the classes and drawing the rows read stored keys, not the indicators again."""
    plan = training.stratified_split(spark, compare.data_dir("sf0.001"))._jdf.queryExecution().toString()
    assert "FlatMapGroupsIn" not in plan


def counted(df, seen):
    """``df``, adding every row that is computed to ``seen``."""

    def count(frames):
        for pdf in frames:
            seen.add(len(pdf))
            yield pdf

    return df.mapInPandas(count, df.schema)


@pytest.mark.parametrize("job", ["approx_knn_classify", "score_history"])
def test_indicators_are_computed_once(spark, monkeypatch, job):
    root, plain, seen = compare.data_dir("sf0.01"), training.feature_matrix, spark.sparkContext.accumulator(0)
    want = training.scored_feature_rows(spark, root).count()
    monkeypatch.setattr(training, "feature_matrix", lambda *args, **how: counted(plain(*args, **how), seen))
    assert getattr(training, job)(spark, root).count() > 0
    assert seen.value == want > 0


def test_models_are_fitted_from_one_stored_copy(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)
    made = [("A", dt.date(2020, 1, 1) + dt.timedelta(i), i % 3, False, [float(i % 3), float(i)]) for i in range(30)]
    table = spark.createDataFrame(made, "ticker string, bar_date date, target int, synthetic boolean, features array<double>")
    training.store_models(counted(table, seen), str(tmp_path / "models"), ["decision_tree", "adaboost", "knn"])
    assert seen.value == 30
