"""Per-bar indicator and label jobs over the curated bars.

Each job returns the key ``(ticker, bar_date)`` and its own columns. Window
jobs only compute what they return: Catalyst prunes unused window
expressions, and the recursive pass runs only for the jobs that need it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schema
from tickwise.functions.windows import by_ticker
from tickwise.operators import indicators as ind
from tickwise.operators.labels import label_bars, label_counts, threshold_label
from tickwise.plans.bars import CURATED_BARS_SQL, curated_bars

KEY = ["ticker", "bar_date"]


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return curated_bars(spark, root).select(*ind.BAR_FIELDS)


def price_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Range, typical price and the two price ratios of every bar."""
    out = _bars(spark, root).transform(ind.price_metrics)
    return out.select(*KEY, "price_range", "typical_price", "high_low_ratio", "close_open_ratio")


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of every bar date."""
    out = _bars(spark, root).transform(ind.calendar_parts)
    return out.select(*KEY, "year", "month", "quarter", "week", "day_of_week", "day_name")


def rolling_extremes(spark: SparkSession, root: str) -> DataFrame:
    """20-bar highest high and lowest low."""
    out = _bars(spark, root).transform(ind.rolling_extremes)
    return out.select(*KEY, "highest_price_period", "lowest_price_period")


def sma(spark: SparkSession, root: str) -> DataFrame:
    """20- and 50-bar simple moving averages of close."""
    return _bars(spark, root).transform(ind.sma).select(*KEY, "sma_20", "sma_50")


def rolling_std(spark: SparkSession, root: str) -> DataFrame:
    """20-bar sample standard deviation of close."""
    return _bars(spark, root).transform(ind.rolling_std).select(*KEY, "stddev")


def relative_volume(spark: SparkSession, root: str) -> DataFrame:
    """20-bar mean volume and the bar's volume relative to it."""
    return _bars(spark, root).transform(ind.relative_volume).select(*KEY, "volume_sma", "volume_ratio")


def daily_return(spark: SparkSession, root: str) -> DataFrame:
    """Fractional close-to-close change."""
    return _bars(spark, root).transform(ind.daily_return).select(*KEY, "daily_return")


def open_change_pct(spark: SparkSession, root: str) -> DataFrame:
    """Percentage open-to-open change."""
    return _bars(spark, root).transform(ind.open_change_pct).select(*KEY, "daily_change_percent")


def stochastic(spark: SparkSession, root: str) -> DataFrame:
    """14-bar %K and its 3-bar mean %D."""
    return _bars(spark, root).transform(ind.stochastic).select(*KEY, "stoch_k", "stoch_d")


def bollinger(spark: SparkSession, root: str) -> DataFrame:
    """20-bar Bollinger bands, width and %B."""
    out = _bars(spark, root).transform(ind.bollinger)
    return out.select(*KEY, "bb_upper", "bb_middle", "bb_lower", "bb_width", "bb_percent")


def ichimoku(spark: SparkSession, root: str) -> DataFrame:
    """Ichimoku lines without forward shift."""
    out = _bars(spark, root).transform(ind.ichimoku)
    return out.select(
        *KEY, "ichimoku_tenkan", "ichimoku_kijun", "ichimoku_senkou_a", "ichimoku_senkou_b"
    )


def ema(spark: SparkSession, root: str) -> DataFrame:
    """EMA 12 and 26 of close."""
    return ind.ema(_bars(spark, root)).select(*KEY, "ema_12", "ema_26")


def macd(spark: SparkSession, root: str) -> DataFrame:
    """MACD line, signal and histogram."""
    return ind.macd(_bars(spark, root)).select(*KEY, "macd", "macd_signal", "macd_histogram")


def rsi(spark: SparkSession, root: str) -> DataFrame:
    """Wilder RSI 14."""
    return ind.rsi(_bars(spark, root)).select(*KEY, "rsi")


def atr(spark: SparkSession, root: str) -> DataFrame:
    """Wilder ATR 14."""
    return ind.atr(_bars(spark, root)).select(*KEY, "atr")


def build_indicator_table(spark: SparkSession, root: str) -> DataFrame:
    """Curated bars with all 31 computed columns."""
    return ind.indicator_table(_bars(spark, root))


def feature_matrix(table: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(ticker, bar_date, *keep, target, features)`` for the complete rows of the indicator table.

    The label comes from ``daily_change_percent``, which the table computed
    over the full series, so dropping incomplete rows cannot shift it.
    """
    rows = ind.complete_rows(table).transform(threshold_label)
    return rows.select(
        *KEY, *keep, "target", F.array(*[F.col(c) for c in schema.FEATURES]).alias("features")
    )


def build_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The 24 ordered features and the label of every complete bar."""
    return feature_matrix(build_indicator_table(spark, root))


def label_targets(spark: SparkSession, root: str) -> DataFrame:
    """Buy/Sell/Hold label of every bar."""
    out = label_bars(_bars(spark, root))
    return out.select(*KEY, "daily_change_percent", "target", "target_label")


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Label counts per ticker."""
    return label_counts(label_bars(_bars(spark, root)))


SNAPSHOT_AS_OF = dt.date(2024, 12, 31)
SNAPSHOT_COLUMNS = ["close", "rsi", "macd", "macd_histogram", "stoch_k", "bb_percent", "sma_20", "sma_50", "atr"]


def indicator_snapshot(bars: DataFrame, as_of: dt.date) -> DataFrame:
    """Each ticker's headline indicators on its last bar on or before ``as_of``.

    Every indicator is causal, so bars after ``as_of`` are filtered out
    before the windows (the filter reaches the scan) without changing any
    value.
    """
    rows = bars.where(F.col("bar_date") <= F.lit(as_of))
    table = rows.transform(ind.stochastic).transform(ind.bollinger).transform(ind.sma)
    table = table.withColumn("_last", F.lead("bar_date").over(by_ticker()).isNull())
    keep = [c for c in table.columns if c not in ("macd", "macd_histogram", "rsi", "atr")]
    smoothed = ind.smoothed(table, ["macd", "macd_signal", "macd_histogram", "rsi", "atr"], keep=keep)
    return smoothed.where("_last").select("ticker", "bar_date", *SNAPSHOT_COLUMNS)


def latest_indicator_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Universe screen of headline indicators as of 2024-12-31."""
    return indicator_snapshot(_bars(spark, root), SNAPSHOT_AS_OF)


# SQL forms of the window indicators, checked against the jobs above.
_W = """
WINDOW w AS (PARTITION BY ticker ORDER BY bar_date),
  w3 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
  w9 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 8 PRECEDING AND CURRENT ROW),
  w14 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
  w20 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
  w26 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 25 PRECEDING AND CURRENT ROW),
  w50 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
  w52 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)
"""

PRICE_METRICS_SQL = CURATED_BARS_SQL + """
SELECT ticker, bar_date, high - low AS price_range, (high + low + close) / 3 AS typical_price,
       CASE WHEN low = 0 THEN NULL ELSE high / low END AS high_low_ratio,
       CASE WHEN open = 0 THEN NULL ELSE close / open END AS close_open_ratio
FROM bars
"""

CALENDAR_PARTS_SQL = CURATED_BARS_SQL + """
SELECT ticker, bar_date, CAST(year(bar_date) AS INTEGER) AS year, CAST(month(bar_date) AS INTEGER) AS month,
       CAST(quarter(bar_date) AS INTEGER) AS quarter, CAST(week(bar_date) AS INTEGER) AS week,
       CAST(isodow(bar_date) - 1 AS INTEGER) AS day_of_week, dayname(bar_date) AS day_name
FROM bars
"""

ROLLING_EXTREMES_SQL = CURATED_BARS_SQL + """
SELECT ticker, bar_date,
       CASE WHEN count(high) OVER w20 = 20 THEN max(high) OVER w20 END AS highest_price_period,
       CASE WHEN count(low) OVER w20 = 20 THEN min(low) OVER w20 END AS lowest_price_period
FROM bars """ + _W

SMA_SQL = CURATED_BARS_SQL + """
SELECT ticker, bar_date,
       CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
       CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50
FROM bars """ + _W

ROLLING_STD_SQL = CURATED_BARS_SQL + """
SELECT ticker, bar_date,
       CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS stddev
FROM bars """ + _W

RELATIVE_VOLUME_SQL = CURATED_BARS_SQL + """
SELECT ticker, bar_date, volume_sma,
       CASE WHEN volume_sma = 0 THEN NULL ELSE volume / volume_sma END AS volume_ratio
FROM (SELECT ticker, bar_date, volume,
             CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END AS volume_sma
      FROM bars """ + _W + ")"

DAILY_RETURN_SQL = CURATED_BARS_SQL + """
SELECT ticker, bar_date, close / lag(close) OVER w - 1 AS daily_return FROM bars """ + _W

OPEN_CHANGE_PCT_SQL = CURATED_BARS_SQL + """
SELECT ticker, bar_date,
       CASE WHEN lag(open) OVER w = 0 THEN NULL
            ELSE (open - lag(open) OVER w) / lag(open) OVER w * 100 END AS daily_change_percent
FROM bars """ + _W

LABEL_TARGETS_SQL = CURATED_BARS_SQL + """
, chg AS (""" + OPEN_CHANGE_PCT_SQL.replace(CURATED_BARS_SQL, "") + """)
SELECT ticker, bar_date, daily_change_percent,
       CASE WHEN daily_change_percent > 1.0 THEN 1 WHEN daily_change_percent < -1.0 THEN 2 ELSE 0 END AS target,
       CASE WHEN daily_change_percent > 1.0 THEN 'Sell' WHEN daily_change_percent < -1.0 THEN 'Buy' ELSE 'Hold' END
         AS target_label
FROM chg
"""

LABEL_DISTRIBUTION_SQL = CURATED_BARS_SQL + """
, lab AS (""" + LABEL_TARGETS_SQL.replace(CURATED_BARS_SQL + "\n, ", "WITH ") + """)
SELECT ticker, count(*) FILTER (WHERE target = 0) AS hold, count(*) FILTER (WHERE target = 1) AS sell,
       count(*) FILTER (WHERE target = 2) AS buy, count(*) AS bars
FROM lab GROUP BY ticker
"""

STOCHASTIC_SQL = CURATED_BARS_SQL + """
, k AS (
  SELECT ticker, bar_date,
         CASE WHEN count(high) OVER w14 = 14 AND max(high) OVER w14 <> min(low) OVER w14
              THEN (close - min(low) OVER w14) / (max(high) OVER w14 - min(low) OVER w14) * 100 END AS stoch_k
  FROM bars """ + _W + """)
SELECT ticker, bar_date, stoch_k,
       CASE WHEN count(stoch_k) OVER w3 = 3 THEN avg(stoch_k) OVER w3 END AS stoch_d
FROM k """ + _W

BOLLINGER_SQL = CURATED_BARS_SQL + """
, b AS (
  SELECT ticker, bar_date, close,
         CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS bb_middle,
         CASE WHEN count(close) OVER w20 = 20 THEN stddev_pop(close) OVER w20 END AS s
  FROM bars """ + _W + """)
SELECT ticker, bar_date, bb_middle + 2 * s AS bb_upper, bb_middle, bb_middle - 2 * s AS bb_lower,
       CASE WHEN bb_middle = 0 THEN NULL ELSE ((bb_middle + 2 * s) - (bb_middle - 2 * s)) / bb_middle * 100 END
         AS bb_width,
       CASE WHEN (bb_middle + 2 * s) - (bb_middle - 2 * s) = 0 THEN NULL
            ELSE (close - (bb_middle - 2 * s)) / ((bb_middle + 2 * s) - (bb_middle - 2 * s)) END AS bb_percent
FROM b
"""

ICHIMOKU_SQL = CURATED_BARS_SQL + """
, m AS (
  SELECT ticker, bar_date,
         CASE WHEN count(high) OVER w9 = 9 THEN (max(high) OVER w9 + min(low) OVER w9) / 2 END AS ichimoku_tenkan,
         CASE WHEN count(high) OVER w26 = 26 THEN (max(high) OVER w26 + min(low) OVER w26) / 2 END AS ichimoku_kijun,
         (max(high) OVER w52 + min(low) OVER w52) / 2 AS ichimoku_senkou_b
  FROM bars """ + _W + """)
SELECT ticker, bar_date, ichimoku_tenkan, ichimoku_kijun,
       (ichimoku_tenkan + ichimoku_kijun) / 2 AS ichimoku_senkou_a, ichimoku_senkou_b
FROM m
"""

# The recursions in SQL: one recursive step per bar, all tickers at once.
_SEQ = """
, seq AS (
  SELECT ticker, bar_date, high, low, close,
         row_number() OVER (PARTITION BY ticker ORDER BY bar_date) AS k,
         greatest(high - low, abs(high - lag(close) OVER (PARTITION BY ticker ORDER BY bar_date)),
                  abs(low - lag(close) OVER (PARTITION BY ticker ORDER BY bar_date))) AS tr0,
         close - lag(close) OVER (PARTITION BY ticker ORDER BY bar_date) AS d
  FROM bars
), rec AS (
  SELECT ticker, k, bar_date, close AS e12, close AS e26, CAST(0 AS DOUBLE) AS g, CAST(0 AS DOUBLE) AS l,
         CAST(NULL AS DOUBLE) AS z
  FROM seq WHERE k = 1
  UNION ALL
  SELECT s.ticker, s.k, s.bar_date,
         (1.0 - 2.0 / 13) * r.e12 + 2.0 / 13 * s.close,
         (1.0 - 2.0 / 27) * r.e26 + 2.0 / 27 * s.close,
         (13 * r.g + greatest(s.d, 0)) / 14,
         (13 * r.l + greatest(-s.d, 0)) / 14,
         CASE WHEN s.k = 26 THEN ((1.0 - 2.0 / 13) * r.e12 + 2.0 / 13 * s.close)
                                 - ((1.0 - 2.0 / 27) * r.e26 + 2.0 / 27 * s.close)
              WHEN s.k > 26 THEN 0.8 * r.z + 0.2 * (((1.0 - 2.0 / 13) * r.e12 + 2.0 / 13 * s.close)
                                 - ((1.0 - 2.0 / 27) * r.e26 + 2.0 / 27 * s.close)) END
  FROM rec r JOIN seq s ON s.ticker = r.ticker AND s.k = r.k + 1
)
"""

_RECURSIVE_BARS_SQL = CURATED_BARS_SQL.replace("WITH valid", "WITH RECURSIVE valid", 1)

EMA_SQL = _RECURSIVE_BARS_SQL + _SEQ + """
SELECT ticker, bar_date, CASE WHEN k >= 12 THEN e12 END AS ema_12, CASE WHEN k >= 26 THEN e26 END AS ema_26
FROM rec
"""

MACD_SQL = _RECURSIVE_BARS_SQL + _SEQ + """
SELECT ticker, bar_date, CASE WHEN k >= 26 THEN e12 - e26 END AS macd,
       CASE WHEN k >= 34 THEN z END AS macd_signal, CASE WHEN k >= 34 THEN (e12 - e26) - z END AS macd_histogram
FROM rec
"""

RSI_SQL = _RECURSIVE_BARS_SQL + _SEQ + """
SELECT ticker, bar_date,
       CASE WHEN k < 14 THEN NULL WHEN l = 0 THEN 100.0 ELSE 100 - 100 / (1 + g / l) END AS rsi
FROM rec
"""

ATR_SQL = _RECURSIVE_BARS_SQL + _SEQ.split("), rec AS")[0] + """
), atr AS (
  SELECT ticker, k, bar_date,
         CASE WHEN k < 14 THEN CAST(0 AS DOUBLE) END AS atr,
         sum(coalesce(tr0, high - low)) OVER (PARTITION BY ticker ORDER BY k ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
           / 14 AS seed,
         coalesce(tr0, high - low) AS tr
  FROM seq
), rec AS (
  SELECT ticker, k, bar_date, CASE WHEN k = 14 THEN seed ELSE atr END AS atr FROM atr WHERE k <= 14
  UNION ALL
  SELECT a.ticker, a.k, a.bar_date, (r.atr * 13 + a.tr) / 14
  FROM rec r JOIN atr a ON a.ticker = r.ticker AND a.k = r.k + 1 AND r.k >= 14
)
SELECT ticker, bar_date, atr FROM rec
"""


def _subquery(sql: str) -> str:
    return "(" + sql + ")"


# The whole indicator table in SQL: the single-indicator queries joined by key.
BUILD_INDICATOR_TABLE_SQL = (
    "SELECT b.ticker, b.bar_date, b.open, b.high, b.low, b.close, b.volume, "
    + ", ".join(schema.INDICATOR_COLUMNS)
    + " FROM "
    + _subquery(CURATED_BARS_SQL + "SELECT * FROM bars")
    + " b"
    + "".join(
        f" JOIN {_subquery(q)} USING (ticker, bar_date)"
        for q in [
            ROLLING_EXTREMES_SQL,
            PRICE_METRICS_SQL,
            RSI_SQL,
            MACD_SQL,
            SMA_SQL,
            EMA_SQL,
            STOCHASTIC_SQL,
            BOLLINGER_SQL,
            ICHIMOKU_SQL,
            ROLLING_STD_SQL,
            RELATIVE_VOLUME_SQL,
            DAILY_RETURN_SQL,
            OPEN_CHANGE_PCT_SQL,
            ATR_SQL,
        ]
    )
)

BUILD_FEATURE_MATRIX_SQL = (
    "SELECT ticker, bar_date, CASE WHEN daily_change_percent > 1.0 THEN 1 WHEN daily_change_percent < -1.0 "
    "THEN 2 ELSE 0 END AS target, [" + ", ".join(schema.FEATURES) + "] AS features FROM "
    + _subquery(BUILD_INDICATOR_TABLE_SQL)
    + " t WHERE volume IS NOT NULL AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in schema.INDICATOR_COLUMNS)
)

LATEST_INDICATOR_SNAPSHOT_SQL = (
    "SELECT ticker, bar_date, " + ", ".join(SNAPSHOT_COLUMNS) + " FROM (SELECT *, row_number() OVER "
    "(PARTITION BY ticker ORDER BY bar_date DESC) AS rn FROM "
    + _subquery(BUILD_INDICATOR_TABLE_SQL)
    + " t WHERE bar_date <= DATE '2024-12-31') WHERE rn = 1"
)
