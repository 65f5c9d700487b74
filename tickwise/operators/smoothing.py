"""Recursive smoothing indicators: EMA, MACD, RSI (Wilder) and ATR (Wilder).

Each value depends on the previous one, from the ticker's first bar on, so no
SQL window frame can express them. They share one grouped Arrow pass: the
bars are shuffled by ticker once, each group (one ticker, at most a few
thousand daily bars) is sorted by date and all recursions run over it. The
columns listed in ``keep`` travel through the pass, so later window
operators partitioned by ticker need no second shuffle and no join back.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickwise.functions.shipping import ship_by_value
from tickwise.functions.windows import nan_to_null

ship_by_value(__name__)

SMOOTHED_COLUMNS = ["ema_12", "ema_26", "macd", "macd_signal", "macd_histogram", "rsi", "atr"]

_SPARK_TYPES = {
    "ticker": T.StringType(),
    "bar_date": T.DateType(),
    "open": T.DoubleType(),
    "high": T.DoubleType(),
    "low": T.DoubleType(),
    "close": T.DoubleType(),
    "adj_close": T.DoubleType(),
    "volume": T.LongType(),
}


def wilder(x: pd.Series, n: int) -> pd.Series:
    """``y_1 = x_1``, ``y_k = ((n - 1) * y_(k-1) + x_k) / n``."""
    return x.ewm(alpha=1.0 / n, adjust=False).mean()


def ema_series(x: pd.Series, n: int) -> pd.Series:
    """``y_1 = x_1``, ``y_k = (1 - a) * y_(k-1) + a * x_k`` with ``a = 2 / (n + 1)``."""
    return x.ewm(span=n, adjust=False).mean()


def macd_series(close: pd.Series) -> tuple[pd.Series, pd.Series, pd.Series]:
    """MACD 12/26 from row 26, its 9-bar signal from row 34 and the histogram."""
    line = (ema_series(close, 12) - ema_series(close, 26)).where(close.index >= 25)
    signal = ema_series(line.iloc[25:], 9).reindex(close.index).where(close.index >= 33)
    return line, signal, line - signal


def rsi_series(close: pd.Series, n: int = 14) -> pd.Series:
    """Wilder RSI: gains and losses smoothed from 0 on row 1, shown from row ``n``; 100 without losses."""
    change = close.diff().fillna(0.0)
    gain, loss = wilder(change.clip(lower=0.0), n), wilder(-change.clip(upper=0.0), n)
    rsi = (100.0 - 100.0 / (1.0 + gain / loss.where(loss > 0))).where(loss > 0, 100.0)
    return rsi.where(close.index >= n - 1)


def atr_series(high: pd.Series, low: pd.Series, close: pd.Series, n: int = 14) -> pd.Series:
    """Wilder ATR: 0.0 on rows 1..n-1, the mean true range on row n, then smoothed."""
    before = close.shift()
    true_range = pd.concat([high - low, (high - before).abs(), (low - before).abs()], axis=1).max(axis=1)
    if len(close) < n:
        return true_range * 0.0
    start = pd.Series([true_range.iloc[:n].mean()], index=[n - 1])
    return wilder(pd.concat([start, true_range.iloc[n:]]), n).reindex(close.index, fill_value=0.0)


def _smooth_group(pdf: pd.DataFrame, keep: list[str], outputs: list[str]) -> pd.DataFrame:
    pdf = pdf.sort_values("bar_date", kind="stable").reset_index(drop=True)
    close = pdf["close"].astype("float64")
    res = pdf[keep].copy()
    for n in (12, 26):
        if f"ema_{n}" in outputs:
            res[f"ema_{n}"] = ema_series(close, n).where(close.index >= n - 1)
    if {"macd", "macd_signal", "macd_histogram"} & set(outputs):
        res["macd"], res["macd_signal"], res["macd_histogram"] = macd_series(close)
    if "rsi" in outputs:
        res["rsi"] = rsi_series(close)
    if "atr" in outputs:
        res["atr"] = atr_series(pdf["high"].astype("float64"), pdf["low"].astype("float64"), close)
    return res[keep + outputs]


def smoothed(bars: DataFrame, outputs: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add the recursive indicators in ``outputs`` to bars ``(ticker, bar_date, high, low, close)``.

    Bars must be unique per ``(ticker, bar_date)`` with non-null prices, as
    the curated table is. NaN results of the warm-up rows come back as NULL.
    """
    outputs = list(outputs or SMOOTHED_COLUMNS)
    keep = ["ticker", "bar_date"] + [c for c in (keep or []) if c not in ("ticker", "bar_date")]
    needed = list(dict.fromkeys(keep + ["close"] + (["high", "low"] if "atr" in outputs else [])))
    fields = [T.StructField(c, _SPARK_TYPES.get(c, bars.schema[c].dataType)) for c in keep]
    fields += [T.StructField(c, T.DoubleType()) for c in outputs]
    out_schema = T.StructType(fields)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        return _smooth_group(pdf, keep, outputs)

    result = bars.select(*needed).groupBy("ticker").applyInPandas(fn, out_schema)
    return result.select(*keep, *[nan_to_null(c).alias(c) for c in outputs])
