"""Backtest of the all-in, long-only strategy as window operators.

The strategy trades at the bar's close in fractional shares, pays no fees
and leaves its last position open. Buying only when flat and selling only
when long means the position after a bar is simply "the latest non-Hold
signal was a Buy", so no row loop is needed: the position is a running
``last(..., ignorenulls)``, and the portfolio value is the capital times a
running product of close-to-close growth on the bars that start long.

All operators take ``(keys..., bar_date, close, signal)`` where ``keys``
names the series (the ticker, or the ticker plus a parameter set), and
they need ``close > 0``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.schema import BUY, SELL

CAPITAL = 100.0
PERIODS_PER_YEAR = 252


def _windows(keys: Sequence[str]):
    w = Window.partitionBy(*keys).orderBy("bar_date")
    return w, w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def positions(signals: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Add ``position`` (1 long, 0 flat, after the bar's trade) and ``action``.

    A Buy while long or a Sell while flat is a Hold.
    """
    w, running = _windows(keys)
    s = F.col("signal")
    latest = F.last(F.when(s.isin(SELL, BUY), s), ignorenulls=True).over(running)
    out = signals.withColumn("position", F.when(latest == BUY, 1).otherwise(0))
    prev = F.lag("position", 1, 0).over(w)
    action = (
        F.when((F.col("position") == 1) & (prev == 0), F.lit("Buy"))
        .when((F.col("position") == 0) & (prev == 1), F.lit("Sell"))
        .otherwise(F.lit("Hold"))
    )
    return out.withColumn("action", action)


def equity_curve(signals: DataFrame, keys: Sequence[str] = ("ticker",), capital: float = CAPITAL) -> DataFrame:
    """Add ``position``, ``action`` and ``portfolio_value``, the value at each close before its trade.

    The entry bar's move does not count, the exit bar's does. The first row
    of the running product carries the capital, so values accumulate in bar
    order exactly as a sequential account would.
    """
    w, running = _windows(keys)
    out = positions(signals, keys)
    prev_pos = F.lag("position").over(w)
    growth = (
        F.when(prev_pos.isNull(), F.lit(capital))
        .when(prev_pos == 1, F.col("close") / F.lag("close").over(w))
        .otherwise(F.lit(1.0))
    )
    return out.withColumn("_growth", growth).withColumn(
        "portfolio_value", F.product("_growth").over(running)
    ).drop("_growth")


def strategy_returns(equity: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Add ``strategy_return``, the bar-to-bar return of the value; 0 on the first row."""
    w, _ = _windows(keys)
    prev = F.lag("portfolio_value").over(w)
    return equity.withColumn(
        "strategy_return", F.coalesce(F.col("portfolio_value") / prev - 1, F.lit(0.0))
    )


def profit_loss(equity: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Add ``profit_loss``, the change in value since the previous bar; NULL on the first."""
    w, _ = _windows(keys)
    return equity.withColumn("profit_loss", F.col("portfolio_value") - F.lag("portfolio_value").over(w))


def cumulative_return(equity: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Add ``cumulative_return``, percent change of value since the series' first bar."""
    _, running = _windows(keys)
    first = F.first("portfolio_value").over(running)
    return equity.withColumn("cumulative_return", (F.col("portfolio_value") / first - 1) * 100)


def drawdowns(equity: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Add ``drawdown``: the fall from the running peak value, as a fraction of it."""
    _, running = _windows(keys)
    peak = F.max("portfolio_value").over(running)
    return equity.withColumn("drawdown", (peak - F.col("portfolio_value")) / peak)


def backtest_summary(
    signals: DataFrame,
    keys: Sequence[str] = ("ticker",),
    capital: float = CAPITAL,
    periods: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """One row per series: total return, Sharpe ratio, maximum drawdown, final value.

    The Sharpe ratio is the mean over population deviation (plus 1e-10) of
    all bar returns, first and flat bars included, times sqrt(periods).
    All windows share the series partitioning, and the final aggregate
    reuses it, so the summary adds no shuffle to the signal table.
    """
    eq = equity_curve(signals, keys, capital).transform(lambda d: strategy_returns(d, keys))
    eq = drawdowns(eq, keys)
    r = F.col("strategy_return")
    final = F.max_by("portfolio_value", "bar_date")
    summary = eq.groupBy(*keys).agg(
        final.alias("final_value"),
        F.avg(r).alias("_mean"),
        F.stddev_pop(r).alias("_std"),
        F.max("drawdown").alias("max_drawdown"),
    )
    return summary.select(
        *keys,
        ((F.col("final_value") - capital) / capital).alias("total_return"),
        (F.col("_mean") / (F.col("_std") + 1e-10) * math.sqrt(periods)).alias("sharpe_ratio"),
        "max_drawdown",
        "final_value",
    )
