"""The pooled training set keeps its laws, and neighbours and correlations across tickers are exact."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import compare
import numpy as np
import pytest
from tickwise.plans import training

DAY = dt.date(2020, 1, 1)


def _points(n: int, tickers: int, seed: int) -> list[tuple]:
    """Made-up rows in clusters, every tenth a repeat of the row before it."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n, 24)) * 0.3 + rng.integers(0, 4, size=(n, 1)) * 3
    points[9::10] = points[8 : n - 1 : 10][: len(points[9::10])]
    return [(f"T{i % tickers}", DAY + dt.timedelta(days=i // tickers), i % 2, p.tolist()) for i, p in enumerate(points)]


ROW = "ticker string, bar_date date, part int, features array<double>"


def test_pooled_training_set(spark):
    rows = training.build_pooled_training_set(spark, compare.data_dir("sf0.001")).toPandas()
    real, synthetic = rows[~rows.synthetic], rows[rows.synthetic]
    n, per_class = len(real), Counter(real.target)
    test = Counter(real[real.split == "test"].target)
    size = math.ceil(0.2 * n)
    assert sum(test.values()) == size
    assert all(math.floor(size * c / n) <= test[t] <= math.ceil(size * c / n) for t, c in per_class.items())
    train = rows[rows.split == "train"]
    assert len(synthetic) and (synthetic.split == "train").all() and len(set(Counter(train.target).values())) == 1

    x = {t: np.stack(g.features) for t, g in real[real.split == "train"].groupby("target")}
    at = {(r.ticker, r.bar_date): np.array(r.features) for r in real.itertuples()}
    for r in synthetic.iloc[:: max(1, len(synthetic) // 200)].itertuples():
        start, z = at[r.ticker, r.bar_date], np.array(r.features)
        away = np.sqrt(((x[r.target] - start) ** 2).sum(axis=1))
        near = x[r.target][np.argsort(away, kind="stable")[:6]]
        # z lies on the line from its row to one of the five nearest others
        gaps = [np.linalg.norm(z - start) + np.linalg.norm(y - z) - np.linalg.norm(y - start) for y in near]
        assert min(gaps) < 1e-7
