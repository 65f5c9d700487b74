"""Buy/Sell/Hold labels from the open-to-open percentage change.

The label is contrarian and describes the same day: a rise of more than 1%
is a Sell, a fall of more than 1% a Buy. It is a training target, not a
forecast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.schema import BUY, HOLD, SELL
from tickwise.operators.indicators import open_change_pct

BUY_THRESHOLD = -1.0
SELL_THRESHOLD = 1.0


def threshold_signal(change: Column, buy: float = BUY_THRESHOLD, sell: float = SELL_THRESHOLD) -> Column:
    """1 (Sell) above ``sell``, 2 (Buy) below ``buy``, else 0 (Hold), also when NULL. Strict bounds."""
    return F.when(change > sell, F.lit(SELL)).when(change < buy, F.lit(BUY)).otherwise(F.lit(HOLD))


def label_name(code: Column) -> Column:
    return (
        F.when(code == HOLD, F.lit("Hold"))
        .when(code == SELL, F.lit("Sell"))
        .when(code == BUY, F.lit("Buy"))
    )


def threshold_label(df: DataFrame, buy: float = BUY_THRESHOLD, sell: float = SELL_THRESHOLD) -> DataFrame:
    """Add ``target`` and ``target_label`` from ``daily_change_percent``."""
    return df.withColumn("target", threshold_signal(F.col("daily_change_percent"), buy, sell)).withColumn(
        "target_label", label_name(F.col("target"))
    )


def label_bars(bars: DataFrame) -> DataFrame:
    """Curated bars with ``daily_change_percent``, ``target`` and ``target_label``."""
    return bars.transform(open_change_pct).transform(threshold_label)


def label_counts(labelled: DataFrame) -> DataFrame:
    """Per ticker, how many bars carry each label."""
    t = F.col("target")
    return labelled.groupBy("ticker").agg(
        F.count(F.when(t == HOLD, 1)).alias("hold"),
        F.count(F.when(t == SELL, 1)).alias("sell"),
        F.count(F.when(t == BUY, 1)).alias("buy"),
        F.count(F.lit(1)).alias("bars"),
    )
