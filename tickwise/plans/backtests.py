"""Backtests of the label signal: positions, equity, returns and summaries.

The signal of a bar is its own label (buy 1% open dips, sell 1% open
rises). Everything runs as windows over the ticker partition created once
by the label's window, and the per-ticker summaries aggregate on that same
partitioning, so each job is one shuffle of the curated bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators import strategy as st
from tickwise.operators.indicators import open_change_pct
from tickwise.operators.labels import label_bars
from tickwise.plans.bars import CURATED_BARS_SQL, curated_bars

KEY = ["ticker", "bar_date"]


def label_signals(bars: DataFrame) -> DataFrame:
    """``(ticker, bar_date, close, signal)`` with the bar's own label as signal."""
    return label_bars(bars.select(*KEY, "open", "close")).select(
        *KEY, "close", F.col("target").alias("signal")
    )


def _equity(spark: SparkSession, root: str) -> DataFrame:
    return st.equity_curve(label_signals(curated_bars(spark, root)))


def positions(spark: SparkSession, root: str) -> DataFrame:
    """Position and trade action after every bar."""
    out = st.positions(label_signals(curated_bars(spark, root)))
    return out.select(*KEY, "signal", "position", "action")


def equity_curve(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio value at every close, 100 per ticker at the start."""
    return _equity(spark, root).select(*KEY, "portfolio_value")


def strategy_returns(spark: SparkSession, root: str) -> DataFrame:
    """Bar-to-bar return of the portfolio value."""
    return st.strategy_returns(_equity(spark, root)).select(*KEY, "strategy_return")


def profit_loss(spark: SparkSession, root: str) -> DataFrame:
    """Change of portfolio value since the ticker's previous bar."""
    return st.profit_loss(_equity(spark, root)).select(*KEY, "profit_loss")


def cumulative_return(spark: SparkSession, root: str) -> DataFrame:
    """Percent change of portfolio value since the ticker's first bar."""
    return st.cumulative_return(_equity(spark, root)).select(*KEY, "cumulative_return")


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return st.backtest_summary(label_signals(curated_bars(spark, root)))


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Largest peak-to-trough fall of the portfolio value, per ticker."""
    return _summary(spark, root).select("ticker", "max_drawdown")


def total_return(spark: SparkSession, root: str) -> DataFrame:
    """Final value and total return, per ticker."""
    return _summary(spark, root).select("ticker", "final_value", "total_return")


def sharpe_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Annualised Sharpe ratio of the bar returns, per ticker."""
    return _summary(spark, root).select("ticker", "sharpe_ratio")


def label_signal_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Return, Sharpe ratio, drawdown and final value of the label strategy, per ticker."""
    return _summary(spark, root).select("ticker", "total_return", "sharpe_ratio", "max_drawdown", "final_value")


BUY_GRID = (-0.5, -1.0, -2.0)
SELL_GRID = (0.5, 1.0, 2.0)


def threshold_sweep(bars: DataFrame, buys=BUY_GRID, sells=SELL_GRID) -> DataFrame:
    """The open-change strategy for every pair of buy and sell thresholds, per ticker.

    The change is computed once per bar; each bar is then repeated for the
    grid by ``explode`` of a literal array (no join), and every grid point
    is its own series keyed ``(ticker, buy_threshold, sell_threshold)``. The
    series keys extend the ticker key, so the label window's partitioning
    is reused and the sweep adds no shuffle.
    """
    chg = bars.select(*KEY, "open", "close").transform(open_change_pct)
    grid = F.array(
        *[
            F.struct(F.lit(float(b)).alias("buy_threshold"), F.lit(float(u)).alias("sell_threshold"))
            for b in buys
            for u in sells
        ]
    )
    rows = chg.withColumn("_g", F.explode(grid)).select(
        *KEY, "close", "daily_change_percent", "_g.buy_threshold", "_g.sell_threshold"
    )
    c = F.col("daily_change_percent")
    signal = (
        F.when(c > F.col("sell_threshold"), F.lit(1))
        .when(c < F.col("buy_threshold"), F.lit(2))
        .otherwise(F.lit(0))
    )
    keys = ("ticker", "buy_threshold", "sell_threshold")
    return st.backtest_summary(rows.withColumn("signal", signal), keys)


def threshold_sweep_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Label-strategy figures over a 3 x 3 grid of buy and sell thresholds."""
    out = threshold_sweep(curated_bars(spark, root))
    return out.select(
        "ticker", "buy_threshold", "sell_threshold", "total_return", "sharpe_ratio", "max_drawdown", "final_value"
    )


def monthly_returns(equity: DataFrame, capital: float = st.CAPITAL) -> DataFrame:
    """Per ticker and calendar month: bars, month-end value and return over the previous month-end."""
    monthly = equity.groupBy("ticker", F.year("bar_date").alias("year"), F.month("bar_date").alias("month")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.max_by("portfolio_value", "bar_date").alias("month_end_value"),
    )
    w = Window.partitionBy("ticker").orderBy("year", "month")
    prev = F.coalesce(F.lag("month_end_value").over(w), F.lit(capital))
    return monthly.withColumn("month_return", F.col("month_end_value") / prev - 1).select(
        "ticker", "year", "month", "bars", "month_end_value", "month_return"
    )


def monthly_strategy_returns(spark: SparkSession, root: str) -> DataFrame:
    """Month-end value and monthly return of the label strategy."""
    return monthly_returns(_equity(spark, root))


def universe_value(equity: DataFrame, capital: float = st.CAPITAL) -> DataFrame:
    """Per date, value, return and drawdown of all tickers' accounts together.

    A ticker keeps its last value on days without a bar, so the total moves
    by each bar's change alone. Changes are summed per date, then along the
    dates, of which there is at most one per calendar day. Sums are decimal:
    they do not depend on row order and lose nothing when values shrink.
    """
    w = Window.partitionBy("ticker").orderBy("bar_date")
    value, start = F.col("portfolio_value").cast("decimal(32,12)"), F.lit(capital).cast("decimal(32,12)")
    previous = F.lag("position").over(w)
    changes = equity.select(
        "bar_date",
        (value - F.coalesce(F.lag(value).over(w), start)).alias("change"),
        (F.col("position") - F.coalesce(previous, F.lit(0))).alias("entered"),
        F.when(previous.isNull(), start).alias("capital"),
    )
    daily = changes.groupBy("bar_date").agg(*(F.sum(c).alias(c) for c in ("change", "entered", "capital")))
    by_date = Window.orderBy("bar_date")
    every = by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = daily.select(
        "bar_date",
        (F.sum("capital").over(every) + F.sum("change").over(by_date)).cast("double").alias("portfolio_value"),
        F.sum("entered").over(by_date).alias("long_tickers"),
    )
    v, peak = F.col("portfolio_value"), F.max("portfolio_value").over(by_date)
    return total.select(
        "*",
        F.coalesce(v / F.lag(v).over(by_date) - 1, F.lit(0.0)).alias("daily_return"),
        ((peak - v) / peak).alias("drawdown"),
    )


def universe_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """The label strategy over all tickers as one portfolio, day by day."""
    return universe_value(_equity(spark, root))


_SIGNAL_SQL = CURATED_BARS_SQL + """
, chg AS (
  SELECT ticker, bar_date, close,
         CASE WHEN lag(open) OVER w = 0 THEN NULL
              ELSE (open - lag(open) OVER w) / lag(open) OVER w * 100 END AS c
  FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
), sig AS (
  SELECT ticker, bar_date, close, CASE WHEN c > 1.0 THEN 1 WHEN c < -1.0 THEN 2 ELSE 0 END AS signal FROM chg
), pos AS (
  SELECT *, CASE WHEN last_value(CASE WHEN signal IN (1, 2) THEN signal END IGNORE NULLS) OVER
              (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) = 2
            THEN 1 ELSE 0 END AS position
  FROM sig
), grow AS (
  SELECT *, CASE WHEN lag(position) OVER w IS NULL THEN 100.0
                 WHEN lag(position) OVER w = 1 THEN close / lag(close) OVER w ELSE 1.0 END AS g,
            coalesce(lag(position) OVER w, 0) AS prev_position
  FROM pos WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
), eq AS (
  SELECT *, product(g) OVER (PARTITION BY ticker ORDER BY bar_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
  FROM grow
), ret AS (
  SELECT *, coalesce(v / lag(v) OVER w - 1, 0) AS r, v - lag(v) OVER w AS pl,
         (v / first_value(v) OVER w - 1) * 100 AS cr,
         (max(v) OVER (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - v)
           / max(v) OVER (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS dd
  FROM eq WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
), summary AS (
  SELECT ticker, (arg_max(v, bar_date) - 100) / 100 AS total_return,
         avg(r) / (stddev_pop(r) + 1e-10) * sqrt(252) AS sharpe_ratio, max(dd) AS max_drawdown,
         arg_max(v, bar_date) AS final_value
  FROM ret GROUP BY ticker
)
"""

POSITIONS_SQL = _SIGNAL_SQL + """
SELECT ticker, bar_date, signal, position,
       CASE WHEN position = 1 AND prev_position = 0 THEN 'Buy'
            WHEN position = 0 AND prev_position = 1 THEN 'Sell' ELSE 'Hold' END AS action
FROM grow
"""
EQUITY_CURVE_SQL = _SIGNAL_SQL + "SELECT ticker, bar_date, v AS portfolio_value FROM eq"
STRATEGY_RETURNS_SQL = _SIGNAL_SQL + "SELECT ticker, bar_date, r AS strategy_return FROM ret"
PROFIT_LOSS_SQL = _SIGNAL_SQL + "SELECT ticker, bar_date, pl AS profit_loss FROM ret"
CUMULATIVE_RETURN_SQL = _SIGNAL_SQL + "SELECT ticker, bar_date, cr AS cumulative_return FROM ret"
MAX_DRAWDOWN_SQL = _SIGNAL_SQL + "SELECT ticker, max_drawdown FROM summary"
TOTAL_RETURN_SQL = _SIGNAL_SQL + "SELECT ticker, final_value, total_return FROM summary"
SHARPE_RATIO_SQL = _SIGNAL_SQL + "SELECT ticker, sharpe_ratio FROM summary"
LABEL_SIGNAL_BACKTEST_SQL = _SIGNAL_SQL + (
    "SELECT ticker, total_return, sharpe_ratio, max_drawdown, final_value FROM summary"
)
MONTHLY_STRATEGY_RETURNS_SQL = _SIGNAL_SQL + """
, m AS (
  SELECT ticker, CAST(year(bar_date) AS INTEGER) AS year, CAST(month(bar_date) AS INTEGER) AS month,
         count(*) AS bars, arg_max(v, bar_date) AS month_end_value
  FROM eq GROUP BY ALL
)
SELECT ticker, year, month, bars, month_end_value,
       month_end_value / coalesce(lag(month_end_value) OVER (PARTITION BY ticker ORDER BY year, month), 100.0) - 1
         AS month_return
FROM m
"""

THRESHOLD_SWEEP_BACKTEST_SQL = (
    _SIGNAL_SQL.replace(
        "), sig AS (\n  SELECT ticker, bar_date, close, CASE WHEN c > 1.0 THEN 1 WHEN c < -1.0 THEN 2 ELSE 0 END"
        " AS signal FROM chg\n",
        "), grid AS (\n  SELECT ticker, bar_date, close, c, unnest([" + ", ".join(
            f"{{'b': {b}, 'u': {u}}}" for b in BUY_GRID for u in SELL_GRID
        ) + "]) AS p FROM chg\n"
        "), sig AS (\n  SELECT ticker || '|' || p.b || '|' || p.u AS ticker, "
        "ticker AS base_ticker, p.b AS buy_threshold, p.u AS sell_threshold, bar_date, close, "
        "CASE WHEN c > p.u THEN 1 WHEN c < p.b THEN 2 ELSE 0 END AS signal "
        "FROM grid\n",
    ).replace(
        "SELECT ticker, (arg_max(v, bar_date) - 100) / 100 AS total_return,",
        "SELECT any_value(base_ticker) AS base_ticker, any_value(buy_threshold) AS buy_threshold, "
        "any_value(sell_threshold) AS sell_threshold, (arg_max(v, bar_date) - 100) / 100 AS total_return,",
    )
    + """
SELECT base_ticker AS ticker, CAST(buy_threshold AS DOUBLE) AS buy_threshold,
       CAST(sell_threshold AS DOUBLE) AS sell_threshold, total_return, sharpe_ratio, max_drawdown, final_value
FROM summary
"""
)

UNIVERSE_PORTFOLIO_SQL = _SIGNAL_SQL + """
, held AS (
  SELECT d.bar_date, last_value(e.v IGNORE NULLS) OVER w AS v, last_value(e.position IGNORE NULLS) OVER w AS position
  FROM (SELECT DISTINCT bar_date FROM eq) d CROSS JOIN (SELECT DISTINCT ticker FROM eq) t
  LEFT JOIN eq e ON e.ticker = t.ticker AND e.bar_date = d.bar_date
  WINDOW w AS (PARTITION BY t.ticker ORDER BY d.bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), total AS (
  SELECT bar_date, sum(coalesce(v, 100.0)) AS value, count(*) FILTER (WHERE position = 1) AS long_tickers
  FROM held GROUP BY bar_date
)
SELECT bar_date, value AS portfolio_value, long_tickers,
       coalesce(value / lag(value) OVER (ORDER BY bar_date) - 1, 0) AS daily_return,
       (max(value) OVER (ORDER BY bar_date) - value) / max(value) OVER (ORDER BY bar_date) AS drawdown
FROM total
"""
