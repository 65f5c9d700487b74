"""Small hand-built inputs with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from tickwise.operators import evaluation as ev
from tickwise.operators import indicators as ind
from tickwise.operators import labels, strategy
from tickwise.operators.smoothing import atr_series, ema_series, rsi_series

D0 = dt.date(2024, 1, 1)


def _bars(spark, closes, ticker="T"):
    rows = [
        (ticker, D0 + dt.timedelta(days=i), float(c), float(c) + 1, float(c) - 1, float(c), 100)
        for i, c in enumerate(closes)
    ]
    return spark.createDataFrame(
        rows, "ticker string, bar_date date, open double, high double, low double, close double, volume bigint"
    )


def test_recursions_with_three_bar_windows():
    close = pd.Series([10.0, 11.0, 13.0, 12.0, 14.0])
    ema = ema_series(close, 3).tolist()
    assert ema[2:] == pytest.approx([11.75, 11.875, 12.9375])
    rsi = rsi_series(close, 3).tolist()
    assert math.isnan(rsi[0]) and math.isnan(rsi[1])
    assert rsi[2:] == pytest.approx([100.0, 64.0, 82.692308], abs=1e-6)
    atr = atr_series(close + 1, close - 1, close, 3).tolist()
    assert atr == pytest.approx([0.0, 0.0, 2.333333, 2.222222, 2.481481], abs=1e-6)


def test_windows_with_three_bar_frames(spark):
    out = _bars(spark, [10, 11, 13, 12, 14]).transform(lambda d: ind.sma(d, (3,))).transform(
        lambda d: ind.stochastic(d, 3, 3)
    )
    rows = {r.bar_date: r for r in out.collect()}
    got = [rows[D0 + dt.timedelta(days=i)] for i in range(5)]
    assert [r.sma_3 for r in got][2:] == pytest.approx([11.333333, 12.0, 13.0], abs=1e-6)
    assert got[0].sma_3 is None and got[1].sma_3 is None
    assert [r.stoch_k for r in got][2:] == pytest.approx([80.0, 50.0, 75.0])


def test_label_bounds_are_strict(spark):
    df = spark.createDataFrame(
        [(i, c) for i, c in enumerate([None, -1.01, -1.0, 0.0, 1.0, 1.01])], "i int, daily_change_percent double"
    )
    got = [r.target for r in labels.threshold_label(df).orderBy("i").collect()]
    assert got == [0, 2, 0, 0, 0, 1]


def test_strategy_walkthrough(spark):
    rows = [(10, 1), (10, 2), (12, 2), (9, 1), (8, 0), (12, 2), (15, 0)]
    df = spark.createDataFrame(
        [("S", D0 + dt.timedelta(days=i), float(c), s) for i, (c, s) in enumerate(rows)],
        "ticker string, bar_date date, close double, signal int",
    )
    eq = strategy.strategy_returns(strategy.equity_curve(df)).orderBy("bar_date").collect()
    assert [r.action for r in eq] == ["Hold", "Buy", "Hold", "Sell", "Hold", "Buy", "Hold"]
    assert [r.portfolio_value for r in eq] == pytest.approx([100, 100, 120, 90, 90, 90, 112.5])
    assert [r.strategy_return for r in eq] == pytest.approx([0, 0, 0.2, -0.25, 0, 0, 0.25])
    s = strategy.backtest_summary(df).collect()[0]
    assert s.final_value == pytest.approx(112.5)
    assert s.total_return == pytest.approx(0.125)
    assert s.max_drawdown == pytest.approx(0.25)
    assert s.sharpe_ratio == pytest.approx(3.006719, abs=1e-6)


def test_all_hold_keeps_capital(spark):
    df = spark.createDataFrame(
        [("S", D0 + dt.timedelta(days=i), 10.0 + i, 0) for i in range(5)],
        "ticker string, bar_date date, close double, signal int",
    )
    s = strategy.backtest_summary(df).collect()[0]
    assert (s.final_value, s.total_return, s.max_drawdown, s.sharpe_ratio) == (100.0, 0.0, 0.0, 0.0)


def test_confusion_and_weighted_metrics(spark):
    pairs = [(0, 0), (0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 0), (2, 1)]
    df = spark.createDataFrame(
        [("T", "knn", a, p) for a, p in pairs], "ticker string, model string, actual int, predicted int"
    )
    counts = ev.confusion_counts(df)
    cm = {(r.actual, r.predicted): r.n for r in ev.confusion_long(counts).collect()}
    assert [[cm[(a, p)] for p in range(3)] for a in range(3)] == [[3, 1, 0], [1, 1, 0], [1, 1, 0]]
    m = ev.metrics(counts).collect()[0]
    assert m.accuracy == pytest.approx(0.5)
    assert m.precision == pytest.approx(0.383333, abs=1e-6)
    assert m.recall == pytest.approx(0.5)
    assert m.f1 == pytest.approx(0.433333, abs=1e-6)


def test_calendar_parts_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),)], "bar_date date")
    r = ind.calendar_parts(df).collect()[0]
    assert (r.year, r.week, r.day_of_week, r.day_name) == (2021, 53, 4, "Friday")


def test_best_model_tie_goes_to_earlier(spark):
    df = spark.createDataFrame(
        [("T", "knn", 0.5), ("T", "random_forest", 0.5), ("T", "ensemble", 0.5)],
        "ticker string, model string, accuracy double",
    )
    best = {r.include_ensemble: r.model for r in ev.best_models(df).collect()}
    assert best == {False: "random_forest", True: "random_forest"}


def test_soft_vote_ties_to_lowest_class(spark):
    df = spark.createDataFrame(
        [("T", D0, "knn", "test", 1, [0.2, 0.4, 0.4]), ("T", D0, "adaboost", "test", 2, None)],
        "ticker string, bar_date date, model string, split string, prediction int, probability array<double>",
    )
    r = ev.soft_vote(df).collect()[0]
    assert r.prediction == 1 and r.probability == pytest.approx([0.2, 0.4, 0.4])


def test_fifty_bars_give_one_feature_row(spark):
    from tickwise.plans.indicators import feature_matrix

    closes = [100 + (i % 7) - (i % 3) for i in range(50)]
    table = ind.indicator_table(_bars(spark, closes))
    assert feature_matrix(table).count() == 1
    assert feature_matrix(ind.indicator_table(_bars(spark, closes[:49]))).count() == 0


def test_series_restart_per_ticker(spark):
    a = _bars(spark, [10, 11, 13, 12, 14], "A")
    b = _bars(spark, [20, 19, 22, 25, 21], "B")
    both = ind.indicator_table(a.unionByName(b)).orderBy("ticker", "bar_date").collect()
    alone = ind.indicator_table(a).orderBy("bar_date").collect()
    assert [r.daily_return for r in both if r.ticker == "A"] == [r.daily_return for r in alone]


def test_curation_ignores_row_order_and_partitioning(spark):
    import compare
    from pyspark.sql import functions as F

    from tickwise.operators.curate import latest_valid_bars
    from tickwise.sources import tables

    landed = tables.bars_landed(spark, compare.data_dir("odd"))
    shuffled = landed.repartition(7, "fetch_id").orderBy(F.rand(5))
    a = sorted(tuple(r) for r in latest_valid_bars(landed).collect())
    b = sorted(tuple(r) for r in latest_valid_bars(shuffled).collect())
    assert a == b
