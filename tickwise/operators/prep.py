"""Training-set preparation: stratified split, standardisation and SMOTE balancing.

Feature rows are ``(ticker, bar_date, target, features array<double>[24])``.
Statistics are aggregates with one row per
ticker, joined back by key; the split draws come from a hash of the seed
and the row key, so they do not depend on partitioning or row order.
The split and SMOTE work per ticker; ``operators.pool`` does both over the rows of all tickers.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.shipping import ship_by_value
from tickwise.schema import FEATURES

ship_by_value(__name__)

SEED = 42
TEST_SHARE = 0.2
N_FEATURES = len(FEATURES)


def _draw(seed: int, *cols) -> F.Column:
    """A reproducible pseudo-random order key from the seed and the row key."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols]))


def class_quotas(rows: DataFrame, test: float = TEST_SHARE) -> DataFrame:
    """Per ``(ticker, target)``: the class count and its test quota.

    The ticker's test size ``ceil(test * n)`` is divided among classes in
    proportion to their counts by largest remainder, in exact integer
    arithmetic; a class with a single row keeps it in train.
    """
    counts = rows.groupBy("ticker", "target").agg(F.count(F.lit(1)).alias("n_c"))
    w = Window.partitionBy("ticker")
    n = F.sum("n_c").over(w)
    total = F.ceil(F.lit(test) * n)
    q = counts.withColumns({"_n": n, "_t": total})
    q = q.withColumns(
        {
            "_floor": F.floor(F.col("_t") * F.col("n_c") / F.col("_n")),
            "_rem": F.pmod(F.col("_t") * F.col("n_c"), F.col("_n")),
        }
    )
    short = F.col("_t") - F.sum("_floor").over(w)
    rank = F.row_number().over(w.orderBy(F.col("_rem").desc(), F.col("target")))
    q = q.withColumn("_extra", F.when(rank <= short, 1).otherwise(0))
    quota = F.when(F.col("n_c") < 2, F.lit(0)).otherwise(F.col("_floor") + F.col("_extra"))
    return q.select("ticker", "target", "n_c", quota.cast("bigint").alias("quota"))


def stratified_split(rows: DataFrame, test: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Add ``split`` ('train' or 'test') keeping each ticker's class shares."""
    quotas = class_quotas(rows, test)
    w = Window.partitionBy("ticker", "target").orderBy(_draw(seed, "ticker", "bar_date"), "bar_date")
    ranked = rows.join(quotas.select("ticker", "target", "quota"), ["ticker", "target"])
    return ranked.withColumn(
        "split", F.when(F.row_number().over(w) <= F.col("quota"), F.lit("test")).otherwise(F.lit("train"))
    ).drop("quota")


def splits_from_scores(scores: DataFrame) -> DataFrame:
    """``(ticker, bar_date, split)`` from landed scores, which agree on a bar's split."""
    return scores.groupBy("ticker", "bar_date").agg(F.first("split").alias("split"))


def scaler_stats(rows: DataFrame) -> DataFrame:
    """Per ticker with train rows: ``means`` and ``scales`` arrays and ``train_rows``.

    Scales are population deviations, 1 where a feature is constant.
    """
    train = rows.where(F.col("split") == "train")
    x = F.col("features")
    aggs = [F.avg(x[j]).alias(f"m{j}") for j in range(N_FEATURES)]
    aggs += [F.stddev_pop(x[j]).alias(f"s{j}") for j in range(N_FEATURES)]
    stats = train.groupBy("ticker").agg(F.count(F.lit(1)).alias("train_rows"), *aggs)
    scales = [F.when(F.col(f"s{j}") == 0, F.lit(1.0)).otherwise(F.col(f"s{j}")) for j in range(N_FEATURES)]
    return stats.select(
        "ticker",
        "train_rows",
        F.array(*[F.col(f"m{j}") for j in range(N_FEATURES)]).alias("means"),
        F.array(*scales).alias("scales"),
    )


def scaler_long(stats: DataFrame) -> DataFrame:
    """The scaler as rows ``(ticker, feature, mean, scale, train_rows)``."""
    pairs = F.arrays_zip(F.col("means").alias("mean"), F.col("scales").alias("scale"))
    return stats.select("ticker", "train_rows", F.posexplode(pairs).alias("feature", "p")).select(
        "ticker", F.col("feature").cast("int").alias("feature"), "p.mean", "p.scale", "train_rows"
    )


def standardize(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Replace ``features`` by z-scores with the ticker's training statistics.

    The statistics are one row per ticker, a dimension joined by key.
    """
    joined = rows.join(stats.select("ticker", "means", "scales"), "ticker")
    z = F.transform("features", lambda x, i: (x - F.col("means")[i]) / F.col("scales")[i])
    return joined.withColumn("features", z).drop("means", "scales")


SMOTE_K = 5


def _rng(seed: int, ticker: str, target: int) -> np.random.Generator:
    return np.random.default_rng([seed, zlib.crc32(ticker.encode("utf-8")), int(target)])


def nearest(x: np.ndarray, k: int, block: int = 512) -> np.ndarray:
    """Indices of the ``k`` nearest other rows of ``x`` (Euclidean), computed in blocks."""
    n = len(x)
    out = np.empty((n, k), dtype=np.int64)
    sq = (x * x).sum(axis=1)
    for s in range(0, n, block):
        q = x[s : s + block]
        d = sq[s : s + block, None] - 2.0 * q @ x.T + sq[None, :]
        d[np.arange(len(q)), np.arange(s, s + len(q))] = np.inf
        idx = np.argpartition(d, k - 1, axis=1)[:, :k] if k < n - 1 else np.argsort(d, axis=1)[:, :k]
        order = np.take_along_axis(d, idx, axis=1).argsort(axis=1, kind="stable")
        out[s : s + len(q)] = np.take_along_axis(idx, order, axis=1)
    return out


def between_neighbours(x: np.ndarray, need: int, ticker: str, target: int, k: int = SMOTE_K, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """``need`` synthetic rows between rows of a class and their nearest others, and the row that each starts from."""
    n = len(x)
    kk = min(k, n - 1)
    nn = nearest(x, kk)
    rng = _rng(seed, ticker, target)
    base = rng.integers(0, n, size=need)
    pick = nn[base, rng.integers(0, kk, size=need)]
    u = rng.random(size=need)
    return base, x[base] + u[:, None] * (x[pick] - x[base])


def _smote_group(pdf: pd.DataFrame, k: int, seed: int) -> pd.DataFrame:
    pdf = pdf.sort_values("bar_date", kind="stable").reset_index(drop=True)
    out = pdf[["ticker", "bar_date", "target", "features"]].copy()
    out["synthetic"] = False
    n = len(pdf)
    need = int(pdf["majority"].iloc[0]) - n
    if need <= 0 or n < 2:
        return out[["ticker", "bar_date", "target", "synthetic", "features"]]
    x = np.stack(pdf["features"].to_numpy()).astype("float64")
    base, synth = between_neighbours(x, need, str(pdf["ticker"].iloc[0]), int(pdf["target"].iloc[0]), k, seed)
    extra = pd.DataFrame(
        {
            "ticker": pdf["ticker"].iloc[0],
            "bar_date": pdf["bar_date"].to_numpy()[base],
            "target": pdf["target"].iloc[0],
            "synthetic": True,
            "features": list(synth),
        }
    )
    return pd.concat([out, extra], ignore_index=True)[["ticker", "bar_date", "target", "synthetic", "features"]]


SMOTE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        T.StructField("target", T.IntegerType()),
        T.StructField("synthetic", T.BooleanType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]
)


def smote(train: DataFrame, k: int = SMOTE_K, seed: int = SEED) -> DataFrame:
    """Grow every smaller class of each ticker to the majority count with interpolated rows.

    A synthetic row is ``x + u * (y - x)`` for a class row ``x`` and one of
    its ``min(k, n_c - 1)`` nearest same-class rows ``y``, ``u`` in [0, 1).
    Each ``(ticker, class)`` group is one task: a ticker has one bar per
    trading day, so a group stays within a few thousand rows whatever the
    data volume, and neighbours are found in blocks, never as pair rows.
    A class with one row is left as it is.
    """
    counts = train.groupBy("ticker", "target").agg(F.count(F.lit(1)).alias("_n"))
    majority = counts.groupBy("ticker").agg(F.max("_n").alias("majority"))
    rows = train.select("ticker", "bar_date", "target", "features").join(majority, "ticker")

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        return _smote_group(pdf, k, seed)

    return rows.groupBy("ticker", "target").applyInPandas(fn, SMOTE_SCHEMA)
