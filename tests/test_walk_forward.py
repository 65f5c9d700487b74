"""Each year is judged from earlier bars alone."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from tickwise.plans.walk_forward import walk_forward

ROWS = "ticker string, bar_date date, close double, target int, features array<double>"


def series(ticker, days, start=dt.date(2020, 1, 1)):
    """Made-up daily rows whose first feature tells the class."""
    for n in range(days):
        target = n % 3
        yield ticker, start + dt.timedelta(days=n), 10.0 + n % 7, target, [10.0 * target + 0.01 * (n % 5)] + [1.0] * 23


def by_year(df):
    return {(r.ticker, r.year): r for r in df.collect()}


def test_years_are_scored_from_the_past(spark):
    rows = list(series("A", 366 + 365 + 1)) + list(series("short", 100))
    whole = by_year(walk_forward(spark.createDataFrame(rows, ROWS)))
    assert set(whole) == {("A", 2021), ("A", 2022)}  # 2020 has no earlier rows
    first, last = whole["A", 2021], whole["A", 2022]
    assert (first.train_rows, first.scored_rows, first.accuracy) == (366, 365, 1.0)
    assert (last.train_rows, last.scored_rows, last.strategy_return, last.buy_hold_return) == (731, 1, 0.0, 0.0)

    scored = [r for r in rows if r[0] == "A" and r[1].year == 2021]
    assert first.buy_hold_return == pytest.approx(scored[-1][2] / scored[0][2] - 1)
    cash, shares = 100.0, 0.0
    for _, _, close, target, _ in scored:  # classes are told apart perfectly, so signals equal targets
        if target == 2 and not shares:
            cash, shares = 0.0, cash / close
        elif target == 1 and shares:
            cash, shares = shares * close, 0.0
    assert first.strategy_return == pytest.approx((cash + shares * scored[-1][2]) / 100 - 1)

    past = by_year(walk_forward(spark.createDataFrame([r for r in rows if r[1].year < 2022], ROWS)))
    assert past == {("A", 2021): first}


def test_no_rows(spark):
    assert walk_forward(spark.createDataFrame([], ROWS)).collect() == []
