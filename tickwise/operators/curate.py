"""Curation of landed bars and landed model scores.

Landed downloads overlap, so one ``(ticker, bar_date)`` arrives in many
versions; the hot ticker carries hundreds per bar. The newest valid version
wins: latest ``fetched_at``, then the largest ``fetch_id``. That order is a
total order over versions, so the pick is a plain ``max_by`` aggregate: Spark
combines versions map-side before the shuffle on the bar key, which keeps a
hot ticker from landing in one task, and the result does not depend on row,
file or batch order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.windows import is_number, nan_to_null

PRICES = ["open", "high", "low", "close"]
VERSION_ORDER = ["fetched_at", "fetch_id"]
BAR_COLUMNS = [
    "ticker",
    "bar_date",
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
    "fetch_id",
    "fetched_at",
]


def valid_bar() -> Column:
    """All four prices are numbers and the close is positive."""
    cond = F.lit(True)
    for c in PRICES:
        cond = cond & is_number(c)
    return cond & (F.col("close") > 0)


def reject_reason() -> Column:
    """Why a landed row fails validation, NULL when it passes."""
    missing = F.lit(False)
    for c in PRICES:
        missing = missing | ~is_number(c)
    return (
        F.when(missing, F.lit("missing_price"))
        .when(F.col("close") <= 0, F.lit("non_positive_close"))
    )


def bar_rejects(landed: DataFrame) -> DataFrame:
    """Landed rows that never become a curated bar, with the reason."""
    return landed.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())


def newest_versions(rows: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Per key, the values of the row that is greatest in ``order``."""
    picked = F.max_by(F.struct(*values), F.struct(*order)).alias("v")
    return rows.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def latest_valid_bars(landed: DataFrame) -> DataFrame:
    """The curated bar table: one row per ``(ticker, bar_date)``, newest valid version.

    Invalid rows are removed before the pick, so they never displace a valid
    version even when newer. NaN ``adj_close`` becomes NULL.
    """
    values = ["open", "high", "low", "close", "adj_close", "volume", "fetch_id", "fetched_at"]
    bars = newest_versions(
        landed.where(valid_bar()), ["ticker", "bar_date"], VERSION_ORDER, values
    )
    return bars.withColumn("adj_close", nan_to_null("adj_close")).select(*BAR_COLUMNS)


SCORE_COLUMNS = [
    "ticker",
    "bar_date",
    "model",
    "split",
    "prediction",
    "probability",
    "scored_at",
    "run_id",
]


def latest_scores(scores: DataFrame) -> DataFrame:
    """Curated scores: per ``(ticker, bar_date, model)`` the newest run's row.

    Newest means latest ``scored_at``, then largest ``run_id``; exact repeats
    collapse, and NULL predictions or probabilities are kept as scored.
    """
    values = ["split", "prediction", "probability", "scored_at", "run_id"]
    return newest_versions(
        scores, ["ticker", "bar_date", "model"], ["scored_at", "run_id"], values
    ).select(*SCORE_COLUMNS)
