"""Backtest of a classifier without hindsight: each year is predicted from earlier bars alone."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.shipping import ship_by_value
from tickwise.operators import neighbors, prep
from tickwise.operators import strategy as st
from tickwise.operators.indicators import BAR_FIELDS, indicator_table
from tickwise.plans.bars import curated_bars
from tickwise.plans.indicators import feature_matrix
from tickwise.workspace import work_root

ship_by_value(__name__)

#: Feature rows that a ticker must have before a year for the year to be judged.
LEAST_HISTORY = 252
MODEL = "knn"


JUDGED = "ticker string, year int, train_rows long, bar_date date, close double, target int, signal int"


def _judge(pdf: pd.DataFrame, least: int) -> pd.DataFrame:
    """The rows of a ticker's judged years with the classes that its earlier rows predict."""
    pdf = pdf.sort_values("bar_date", kind="stable").reset_index(drop=True)
    x, y = np.stack(pdf["features"].to_numpy()).astype("float64"), pdf["target"].to_numpy()
    year, ticker, found = pd.to_datetime(pdf["bar_date"]).dt.year.to_numpy(), pdf["ticker"].iloc[0], []
    for start in np.flatnonzero(np.r_[True, year[1:] != year[:-1]]):
        if start < max(least, 1):
            continue
        past, own = x[:start], year == year[start]
        same = (past == past[0]).all(axis=0)
        mean, scale = np.where(same, past[0], past.mean(axis=0)), np.where(same, 1.0, past.std(axis=0))
        past = (past - mean) / scale
        rows, classes, days = [past], [y[:start]], [2 * np.arange(start)]
        most = np.bincount(y[:start]).max()
        for target in np.unique(y[:start]):
            at = np.flatnonzero(y[:start] == target)
            if 2 <= len(at) < most:
                base, synthetic = prep.between_neighbours(past[at], most - len(at), f"{year[start]}|{ticker}", int(target))
                rows.append(synthetic)
                classes.append(np.full(len(base), target))
                days.append(2 * at[base] + 1)  # after the row it starts from
        order = np.argsort(np.concatenate(days), kind="stable")
        train, labels = np.concatenate(rows)[order], np.concatenate(classes)[order]
        signal, _ = neighbors.nearest_votes(train, labels, (x[own] - mean) / scale)
        judged = pdf.loc[own, ["ticker", "bar_date", "close", "target"]]
        found.append(judged.assign(year=year[start], train_rows=start, signal=signal))
    columns = [c.split()[0] for c in JUDGED.split(", ")]
    return pd.concat(found)[columns] if found else pd.DataFrame(columns=columns, dtype=object)


def walk_forward(rows: DataFrame, least: int = LEAST_HISTORY) -> DataFrame:
    """One row per ticker and judged year, from ``(ticker, bar_date, close, target, features)``.

    The rows before a year train, those in it are scored. A ticker's rows are shuffled once and serve
    all its years: each scales, balances and searches them anew where they are.
    """
    work_root(rows.sparkSession)
    rows = rows.select("ticker", "bar_date", "close", "target", "features")
    signals = rows.groupBy("ticker").applyInPandas(lambda pdf: _judge(pdf, least), JUDGED)
    signals = signals.checkpoint()  # read twice below
    figures = signals.groupBy("ticker", "year").agg(
        F.first("train_rows").alias("train_rows"),
        F.count(F.lit(1)).alias("scored_rows"),
        F.avg((F.col("signal") == F.col("target")).cast("double")).alias("accuracy"),
        (F.max_by("close", "bar_date") / F.min_by("close", "bar_date") - 1).alias("buy_hold_return"),
    )
    returns = st.backtest_summary(signals, ("ticker", "year")).withColumnRenamed("total_return", "strategy_return")
    return figures.join(returns, ["ticker", "year"]).select(
        "ticker", "year", F.lit(MODEL).alias("model"), "train_rows", "scored_rows", "accuracy", "strategy_return", "buy_hold_return"
    )


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Nearest-neighbour signals of every ticker and year against buying and holding."""
    table = indicator_table(curated_bars(spark, root).select(*BAR_FIELDS))
    return walk_forward(feature_matrix(table, keep=("close",)))
