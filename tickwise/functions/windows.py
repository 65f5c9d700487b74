"""Window specs and frame helpers shared by the per-bar operators.

Every series is partitioned by ticker and ordered by bar date, and frames
count rows, so weekends, holidays and delisting gaps leave no holes. After
curation a ticker holds one row per trading day, at most a few thousand
rows, so a ticker partition always fits in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

KEY = ["ticker", "bar_date"]

def by_ticker():
    """Each ticker's bars in date order."""
    return Window.partitionBy("ticker").orderBy("bar_date")


def running():
    """From the ticker's first bar to the current one."""
    return by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing(n: int):
    """The current row and the ``n - 1`` rows before it."""
    return by_ticker().rowsBetween(1 - n, Window.currentRow)


def full(agg: Column, x: str | Column, n: int) -> Column:
    """``agg`` over the last ``n`` rows, NULL unless all ``n`` values of ``x`` are present."""
    x = F.col(x) if isinstance(x, str) else x
    return F.when(F.count(x).over(trailing(n)) == n, agg.over(trailing(n)))


def nan_to_null(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def is_number(c: str | Column) -> Column:
    """True when the double is neither NULL nor NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)
