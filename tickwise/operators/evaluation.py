"""Held-out evaluation of classifier scores: ensemble, confusion, metrics, ranking.

Predictions arrive as long rows ``(ticker, bar_date, model, split,
prediction, probability)``. Every metric here is an ordinary grouped
aggregate over ``(ticker, model)``, so all tickers and models are evaluated
in one job, with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.schema import ALL_MODELS, CLASSES, ENSEMBLE

TIE_EPSILON = 1e-12


def argmax_class(p0: Column, p1: Column, p2: Column, eps: float = TIE_EPSILON) -> Column:
    """Class code of the largest probability; values within ``eps`` tie and the lowest code wins."""
    top = F.greatest(p0, p1, p2)
    return F.when(p0 >= top - eps, F.lit(0)).when(p1 >= top - eps, F.lit(1)).otherwise(F.lit(2))


def soft_vote(scores: DataFrame) -> DataFrame:
    """Equal-weight mean of the non-null probability vectors per bar, and its argmax.

    Models with a NULL probability are left out of the mean; a bar with no
    probability at all gets no ensemble row.
    """
    p = F.col("probability")
    rows = scores.where(p.isNotNull())
    avg = rows.groupBy("ticker", "bar_date").agg(
        F.first("split").alias("split"),
        *[F.avg(p[i]).alias(f"_p{i}") for i in CLASSES],
    )
    return avg.select(
        "ticker",
        "bar_date",
        "split",
        argmax_class(F.col("_p0"), F.col("_p1"), F.col("_p2")).alias("prediction"),
        F.array("_p0", "_p1", "_p2").alias("probability"),
    )


def held_out(scores: DataFrame, targets: DataFrame) -> DataFrame:
    """Test rows with a prediction, joined to the actual class of their bar.

    ``scores`` has ``(ticker, bar_date, model, split, prediction)``;
    ``targets`` has ``(ticker, bar_date, target)``.
    """
    test = scores.where((F.col("split") == "test") & F.col("prediction").isNotNull())
    return test.join(targets.select("ticker", "bar_date", "target"), ["ticker", "bar_date"]).select(
        "ticker", "bar_date", "model", F.col("target").alias("actual"), F.col("prediction").alias("predicted")
    )


def with_ensemble(scores: DataFrame) -> DataFrame:
    """The base models' scores plus the soft-vote ensemble's, as ``model = 'ensemble'``."""
    ens = soft_vote(scores).withColumn("model", F.lit(ENSEMBLE))
    cols = ["ticker", "bar_date", "model", "split", "prediction", "probability"]
    return scores.select(*cols).unionByName(ens.select(*cols))


def _cell(a: int, p: int) -> str:
    return f"cm_{a}_{p}"


def confusion_counts(rows: DataFrame) -> DataFrame:
    """One row per ``(ticker, model)``: held-out count and the nine cells ``cm_{actual}_{predicted}``."""
    cells = [
        F.count(F.when((F.col("actual") == a) & (F.col("predicted") == p), 1)).alias(_cell(a, p))
        for a in CLASSES
        for p in CLASSES
    ]
    return rows.groupBy("ticker", "model").agg(F.count(F.lit(1)).alias("held_out"), *cells)


def confusion_long(counts: DataFrame) -> DataFrame:
    """The nine cells as rows ``(ticker, model, actual, predicted, n)``, zeros included."""
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(_cell(a, p)).alias("n"))
            for a in CLASSES
            for p in CLASSES
        ]
    )
    return counts.select("ticker", "model", F.explode(cells).alias("c")).select(
        "ticker", "model", "c.actual", "c.predicted", "c.n"
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def metrics(counts: DataFrame) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 from the confusion cells.

    An undefined ratio counts as 0; F1 is computed per class and then
    weighted by the actual-class share.
    """
    cm = {(a, p): F.col(_cell(a, p)).cast("double") for a in CLASSES for p in CLASSES}
    total = F.col("held_out").cast("double")
    correct = sum((cm[(c, c)] for c in CLASSES), F.lit(0.0))
    precision = recall = f1 = F.lit(0.0)
    for c in CLASSES:
        actual = sum((cm[(c, p)] for p in CLASSES), F.lit(0.0))
        predicted = sum((cm[(a, c)] for a in CLASSES), F.lit(0.0))
        p_c = _ratio(cm[(c, c)], predicted)
        r_c = _ratio(cm[(c, c)], actual)
        f_c = F.when(p_c + r_c > 0, 2 * p_c * r_c / (p_c + r_c)).otherwise(F.lit(0.0))
        w = actual / total
        precision = precision + w * p_c
        recall = recall + w * r_c
        f1 = f1 + w * f_c
    return counts.select(
        "ticker",
        "model",
        "held_out",
        correct.cast("bigint").alias("correct"),
        (correct / total).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
    )


def model_rank() -> Column:
    """Position of the model in the fixed tie-break order."""
    expr = F.lit(len(ALL_MODELS))
    for i, m in reversed(list(enumerate(ALL_MODELS))):
        expr = F.when(F.col("model") == m, F.lit(i)).otherwise(expr)
    return expr


def leaderboard(metric_rows: DataFrame) -> DataFrame:
    """Rank models per ticker by accuracy, ties in the fixed model order; ranks are distinct."""
    w = Window.partitionBy("ticker").orderBy(F.col("accuracy").desc(), model_rank())
    return metric_rows.withColumn("rank", F.row_number().over(w))


def best_models(metric_rows: DataFrame) -> DataFrame:
    """Per ticker and ``include_ensemble``, the most accurate model under the tie order.

    Base models compete in both variants and the ensemble only when
    included; each candidate row is repeated by ``explode``, not a join.
    """
    flags = F.when(F.col("model") == ENSEMBLE, F.array(F.lit(True))).otherwise(
        F.array(F.lit(False), F.lit(True))
    )
    cands = metric_rows.select("ticker", "model", "accuracy", F.explode(flags).alias("include_ensemble"))
    w = Window.partitionBy("ticker", "include_ensemble").orderBy(F.col("accuracy").desc(), model_rank())
    top = cands.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return top.select("ticker", "include_ensemble", "model", "accuracy")
