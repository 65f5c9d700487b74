"""Per-bar technical indicators over curated bars.

Inputs are curated bars: unique ``(ticker, bar_date)``, numeric prices.
Every operator adds columns and keeps the rest, so they chain with
``DataFrame.transform``. Window operators all use the same partitioning and
ordering, which Spark plans as one exchange and one sort; divisions use
``try_divide`` so a zero divisor gives NULL, never infinity or an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise import schema
from tickwise.functions.windows import by_ticker, full, trailing
from tickwise.operators.smoothing import SMOOTHED_COLUMNS, smoothed


def _c(name: str) -> Column:
    return F.col(name)


def price_metrics(bars: DataFrame) -> DataFrame:
    """Range, typical price, and the high/low and close/open ratios of each bar."""
    return bars.withColumns(
        {
            "price_range": _c("high") - _c("low"),
            "typical_price": (_c("high") + _c("low") + _c("close")) / 3,
            "high_low_ratio": F.try_divide(_c("high"), _c("low")),
            "close_open_ratio": F.try_divide(_c("close"), _c("open")),
        }
    )


def calendar_parts(df: DataFrame, date_col: str = "bar_date") -> DataFrame:
    """Calendar year, month, quarter, ISO week, weekday (Monday = 0) and day name."""
    d = _c(date_col)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "quarter": F.quarter(d),
            "week": F.weekofyear(d),
            "day_of_week": F.weekday(d),
            "day_name": F.date_format(d, "EEEE"),
        }
    )


def rolling_extremes(bars: DataFrame, n: int = 20) -> DataFrame:
    """Highest high and lowest low over the last ``n`` bars, from row ``n``."""
    return bars.withColumns(
        {
            "highest_price_period": full(F.max("high"), "high", n),
            "lowest_price_period": full(F.min("low"), "low", n),
        }
    )


def sma(bars: DataFrame, ns: tuple[int, ...] = (20, 50)) -> DataFrame:
    """Simple moving averages of close, each from row ``n``."""
    return bars.withColumns({f"sma_{n}": full(F.avg("close"), "close", n) for n in ns})


def rolling_std(bars: DataFrame, n: int = 20) -> DataFrame:
    """Sample standard deviation of close over the last ``n`` bars."""
    return bars.withColumn("stddev", full(F.stddev_samp("close"), "close", n))


def relative_volume(bars: DataFrame, n: int = 20) -> DataFrame:
    """Mean volume including the current bar, and the bar's volume over it."""
    return bars.withColumn("volume_sma", full(F.avg("volume"), "volume", n)).withColumn(
        "volume_ratio", F.try_divide(_c("volume").cast("double"), _c("volume_sma"))
    )


def daily_return(bars: DataFrame) -> DataFrame:
    """Fractional change of close from the ticker's previous bar."""
    prev = F.lag("close").over(by_ticker())
    return bars.withColumn("daily_return", F.try_divide(_c("close"), prev) - 1)


def open_change(open_col: Column, prev_open: Column) -> Column:
    """``(open - previous open) / previous open * 100``, in that operation order."""
    return F.try_divide(open_col - prev_open, prev_open) * 100


def open_change_pct(bars: DataFrame) -> DataFrame:
    """Percentage change of the open from the previous bar's open."""
    prev = F.lag("open").over(by_ticker())
    return bars.withColumn("daily_change_percent", open_change(_c("open"), prev))


def stochastic(bars: DataFrame, n: int = 14, smooth: int = 3) -> DataFrame:
    """%K over ``n`` bars, NULL for a flat range, and %D, its ``smooth``-bar mean."""
    hh = full(F.max("high"), "high", n)
    ll = full(F.min("low"), "low", n)
    k = F.try_divide(_c("close") - ll, hh - ll) * 100
    return bars.withColumn("stoch_k", k).withColumn(
        "stoch_d", full(F.avg("stoch_k"), "stoch_k", smooth)
    )


def bollinger(bars: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """Bands at ``k`` population deviations around the ``n``-bar mean, width and %B."""
    mid = full(F.avg("close"), "close", n)
    dev = full(F.stddev_pop("close"), "close", n)
    out = bars.withColumns({"bb_middle": mid, "_bb_dev": dev})
    out = out.withColumns(
        {
            "bb_upper": _c("bb_middle") + k * _c("_bb_dev"),
            "bb_lower": _c("bb_middle") - k * _c("_bb_dev"),
        }
    )
    return out.withColumns(
        {
            "bb_width": F.try_divide(_c("bb_upper") - _c("bb_lower"), _c("bb_middle")) * 100,
            "bb_percent": F.try_divide(_c("close") - _c("bb_lower"), _c("bb_upper") - _c("bb_lower")),
        }
    ).drop("_bb_dev")


def ichimoku(bars: DataFrame, n1: int = 9, n2: int = 26, n3: int = 52) -> DataFrame:
    """Conversion, base and leading-span lines, without the forward shift.

    Span B accepts a partial frame, so it is defined from the first bar.
    """

    def mid(n: int) -> Column:
        return (full(F.max("high"), "high", n) + full(F.min("low"), "low", n)) / 2

    span_b = (F.max("high").over(trailing(n3)) + F.min("low").over(trailing(n3))) / 2
    out = bars.withColumns(
        {"ichimoku_tenkan": mid(n1), "ichimoku_kijun": mid(n2), "ichimoku_senkou_b": span_b}
    )
    return out.withColumn(
        "ichimoku_senkou_a", (_c("ichimoku_tenkan") + _c("ichimoku_kijun")) / 2
    )


def ema(bars: DataFrame) -> DataFrame:
    """EMA 12 and 26 of close, seeded with the first close."""
    return smoothed(bars, ["ema_12", "ema_26"])


def macd(bars: DataFrame) -> DataFrame:
    """MACD line, signal and histogram."""
    return smoothed(bars, ["macd", "macd_signal", "macd_histogram"])


def rsi(bars: DataFrame) -> DataFrame:
    """14-bar RSI with Wilder smoothing."""
    return smoothed(bars, ["rsi"])


def atr(bars: DataFrame) -> DataFrame:
    """14-bar average true range with Wilder smoothing."""
    return smoothed(bars, ["atr"])


BAR_FIELDS = ["ticker", "bar_date", "open", "high", "low", "close", "volume"]


def indicator_table(bars: DataFrame) -> DataFrame:
    """Curated bars widened with the 4 price metrics and 27 indicator columns.

    The window indicators run first, over one shuffle by ticker; the grouped
    recursive pass then reuses that partitioning (its input is already
    clustered by ticker) and carries the window columns through, so the
    whole table costs one exchange and one sort on top of the curated bars.
    Running the grouped pass first would cost a second exchange, because
    Spark cannot see that its output is still partitioned by ticker.
    """
    wide = (
        bars.select(*BAR_FIELDS)
        .transform(rolling_extremes)
        .transform(price_metrics)
        .transform(sma)
        .transform(stochastic)
        .transform(bollinger)
        .transform(ichimoku)
        .transform(rolling_std)
        .transform(relative_volume)
        .transform(daily_return)
        .transform(open_change_pct)
    )
    windowed = [c for c in wide.columns if c not in SMOOTHED_COLUMNS]
    return smoothed(wide, SMOOTHED_COLUMNS, keep=windowed).select(*BAR_FIELDS, *schema.INDICATOR_COLUMNS)


def complete_rows(table: DataFrame) -> DataFrame:
    """Rows of the indicator table with volume and all 31 computed columns present."""
    cond = F.lit(True)
    for c in ["volume", *schema.INDICATOR_COLUMNS]:
        cond = cond & _c(c).isNotNull()
    return table.where(cond)
