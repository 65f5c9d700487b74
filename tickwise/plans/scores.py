"""Jobs over landed classifier scores: curation, ensemble, held-out metrics, signals.

Scores are curated to the newest run per ``(ticker, bar_date, model)``;
the actual class of a bar is its label over the curated bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schema
from tickwise.operators import evaluation as ev
from tickwise.operators import strategy as st
from tickwise.operators.curate import latest_scores
from tickwise.operators.labels import label_bars
from tickwise.plans.bars import CURATED_BARS_SQL, curated_bars
from tickwise.plans.indicators import build_indicator_table, feature_matrix
from tickwise.sources import tables
from tickwise.workspace import new_run_dir

KEY = ["ticker", "bar_date"]


def curated_scores(spark: SparkSession, root: str) -> DataFrame:
    return latest_scores(tables.model_scores(spark, root))


def bar_targets(spark: SparkSession, root: str) -> DataFrame:
    """``(ticker, bar_date, target)`` for every curated bar."""
    bars = curated_bars(spark, root).select(*KEY, "open", "close")
    return label_bars(bars).select(*KEY, "target")


def curate_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Write the curated score table (partitioned by model) and read it back."""
    out = new_run_dir(spark, "curate_model_scores")
    scores = curated_scores(spark, root)
    # One folder per model, but rows spread over tasks by (model, ticker): only
    # five models exist, so partitioning by model alone would funnel every
    # score through five tasks.
    scores.repartition("model", "ticker").sortWithinPartitions("model", "ticker", "bar_date").write.mode(
        "errorifexists"
    ).partitionBy("model").parquet(out)
    back = spark.read.parquet(out)
    return back.select(*[F.col(c).cast(schema.MODEL_SCORES[c].dataType) if c in schema.MODEL_SCORES.names
                         else F.col(c) for c in
                         ["ticker", "bar_date", "model", "split", "prediction", "probability", "scored_at", "run_id"]])


def soft_vote_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weight soft vote of the five classifiers per bar."""
    return ev.soft_vote(curated_scores(spark, root)).select(*KEY, "split", "prediction", "probability")


def _held_out(spark: SparkSession, root: str) -> DataFrame:
    return ev.held_out(ev.with_ensemble(curated_scores(spark, root)), bar_targets(spark, root))


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    return ev.metrics(ev.confusion_counts(_held_out(spark, root)))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Full 3 x 3 held-out confusion counts per ticker and model."""
    return ev.confusion_long(ev.confusion_counts(_held_out(spark, root)))


def model_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy per ticker and model."""
    return _metrics(spark, root).select("ticker", "model", "held_out", "correct", "accuracy")


def weighted_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Support-weighted precision, recall and F1 per ticker and model."""
    return _metrics(spark, root).select("ticker", "model", "accuracy", "precision", "recall", "f1")


def best_model(spark: SparkSession, root: str) -> DataFrame:
    """Most accurate model per ticker, with and without the ensemble."""
    return ev.best_models(_metrics(spark, root))


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The six models of every ticker ranked by held-out accuracy."""
    out = ev.leaderboard(_metrics(spark, root))
    return out.select("ticker", "model", "held_out", "accuracy", "precision", "recall", "f1", "rank")


def signal_hit(spark: SparkSession, root: str) -> DataFrame:
    """Whether each scored bar's prediction matches its label."""
    rows = curated_scores(spark, root).join(bar_targets(spark, root), KEY)
    hit = F.when(F.col("prediction") == F.col("target"), 1).otherwise(0)
    return rows.select(*KEY, "model", "split", "target", "prediction", hit.alias("hit"))


def predicted_signals(bars: DataFrame, scores: DataFrame, best: DataFrame) -> DataFrame:
    """Every bar of a ticker with a best model, with that model's prediction (any split).

    ``best`` holds one row per ticker; the join to the scores is by key on
    ``(ticker, bar_date, model)``, never by position.
    """
    chosen = bars.join(best.select("ticker", "model"), "ticker")
    preds = scores.select(*KEY, "model", F.col("prediction").alias("predicted_signal"))
    return chosen.join(preds, [*KEY, "model"], "left")


def _base_best(spark: SparkSession, root: str) -> DataFrame:
    return best_model(spark, root).where(~F.col("include_ensemble"))


def predicted_signal_by_bar(spark: SparkSession, root: str) -> DataFrame:
    """Every bar with its ticker's best base model's prediction, for the backtest."""
    bars = curated_bars(spark, root).select(*KEY)
    out = predicted_signals(bars, curated_scores(spark, root), _base_best(spark, root))
    return out.select(*KEY, "model", "predicted_signal")


def model_signal_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Backtest of each ticker's best base model's predictions over its complete bars."""
    bars = curated_bars(spark, root)
    complete = feature_matrix(build_indicator_table(spark, root)).select(*KEY)
    rows = complete.join(bars.select(*KEY, "close"), KEY)
    sig = predicted_signals(rows, curated_scores(spark, root), _base_best(spark, root))
    sig = sig.withColumn("signal", F.coalesce("predicted_signal", F.lit(0)))
    summary = st.backtest_summary(sig.select(*KEY, "close", "signal"))
    models = sig.groupBy("ticker").agg(F.first("model").alias("model"))
    return summary.join(models, "ticker").select(
        "ticker", "model", "total_return", "sharpe_ratio", "max_drawdown", "final_value"
    )


CURATED_SCORES_SQL = """
WITH scores AS (
  SELECT ticker, bar_date, model, split, prediction, probability, scored_at, run_id FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, bar_date, model ORDER BY scored_at DESC, run_id DESC) AS rn
    FROM model_scores) WHERE rn = 1
)
"""

CURATE_MODEL_SCORES_SQL = CURATED_SCORES_SQL + "SELECT * FROM scores"

SOFT_VOTE_ENSEMBLE_SQL = CURATED_SCORES_SQL + """
, m AS (
  SELECT ticker, bar_date, any_value(split) AS split, avg(probability[1]) AS p0, avg(probability[2]) AS p1,
         avg(probability[3]) AS p2
  FROM scores WHERE probability IS NOT NULL GROUP BY ticker, bar_date
)
SELECT ticker, bar_date, split,
       CASE WHEN p0 >= greatest(p0, p1, p2) - 1e-12 THEN 0 WHEN p1 >= greatest(p0, p1, p2) - 1e-12 THEN 1 ELSE 2 END
         AS prediction,
       [p0, p1, p2] AS probability
FROM m
"""

def _weighted_sql() -> dict[str, str]:
    """Support-weighted precision, recall and F1 over the nine ``cm_a_p`` columns, in SQL."""
    terms: dict[str, list[str]] = {"precision": [], "recall": [], "f1": []}
    for c in schema.CLASSES:
        share = f"(cm_{c}_0 + cm_{c}_1 + cm_{c}_2) / held_out"
        p = f"coalesce(cm_{c}_{c} / nullif(cm_0_{c} + cm_1_{c} + cm_2_{c}, 0), 0)"
        r = f"coalesce(cm_{c}_{c} / nullif(cm_{c}_0 + cm_{c}_1 + cm_{c}_2, 0), 0)"
        f = f"coalesce(2 * {p} * {r} / nullif({p} + {r}, 0), 0)"
        terms["precision"].append(f"{share} * {p}")
        terms["recall"].append(f"{share} * {r}")
        terms["f1"].append(f"{share} * {f}")
    return {k: " + ".join(v) for k, v in terms.items()}


_HELD_OUT_SQL = (
    CURATED_BARS_SQL
    + """
, targets AS (
  SELECT ticker, bar_date,
         CASE WHEN (open - lag(open) OVER w) / nullif(lag(open) OVER w, 0) * 100 > 1.0 THEN 1
              WHEN (open - lag(open) OVER w) / nullif(lag(open) OVER w, 0) * 100 < -1.0 THEN 2 ELSE 0 END AS target
  FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
), scores AS (
  SELECT ticker, bar_date, model, split, prediction, probability FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, bar_date, model ORDER BY scored_at DESC, run_id DESC) AS rn
    FROM model_scores) WHERE rn = 1
), ens AS (
  SELECT ticker, bar_date, 'ensemble' AS model, any_value(split) AS split,
         avg(probability[1]) AS p0, avg(probability[2]) AS p1, avg(probability[3]) AS p2
  FROM scores WHERE probability IS NOT NULL GROUP BY ticker, bar_date
), allscores AS (
  SELECT ticker, bar_date, model, split, prediction FROM scores
  UNION ALL
  SELECT ticker, bar_date, model, split,
         CASE WHEN p0 >= greatest(p0, p1, p2) - 1e-12 THEN 0 WHEN p1 >= greatest(p0, p1, p2) - 1e-12 THEN 1 ELSE 2 END
  FROM ens
), held AS (
  SELECT s.ticker, s.model, t.target AS actual, s.prediction AS predicted
  FROM allscores s JOIN targets t USING (ticker, bar_date)
  WHERE s.split = 'test' AND s.prediction IS NOT NULL
), cm AS (
  SELECT ticker, model, count(*) AS held_out,
"""
    + ",\n".join(
        f"         count(*) FILTER (WHERE actual = {a} AND predicted = {p}) AS cm_{a}_{p}"
        for a in schema.CLASSES
        for p in schema.CLASSES
    )
    + """
  FROM held GROUP BY ticker, model
), met AS (
  SELECT ticker, model, held_out, cm_0_0 + cm_1_1 + cm_2_2 AS correct,
         (cm_0_0 + cm_1_1 + cm_2_2) / held_out AS accuracy, """ + ", ".join(
        f"{expr} AS {name}" for name, expr in _weighted_sql().items()
    ) + """
  FROM cm
)
"""
)

CONFUSION_MATRIX_SQL = _HELD_OUT_SQL + """
SELECT ticker, model, c.a AS actual, c.p AS predicted, c.n AS n FROM (
  SELECT ticker, model, unnest([""" + ", ".join(
    f"{{'a': {a}, 'p': {p}, 'n': cm_{a}_{p}}}" for a in schema.CLASSES for p in schema.CLASSES
) + """]) AS c FROM cm)
"""

MODEL_ACCURACY_SQL = _HELD_OUT_SQL + "SELECT ticker, model, held_out, correct, accuracy FROM met"
WEIGHTED_METRICS_SQL = _HELD_OUT_SQL + "SELECT ticker, model, accuracy, precision, recall, f1 FROM met"

_ORDER_SQL = "CASE model " + " ".join(f"WHEN '{m}' THEN {i}" for i, m in enumerate(schema.ALL_MODELS)) + " END"

MODEL_LEADERBOARD_SQL = _HELD_OUT_SQL + f"""
SELECT ticker, model, held_out, accuracy, precision, recall, f1,
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY accuracy DESC, {_ORDER_SQL}) AS INTEGER) AS rank
FROM met
"""

_BEST_SQL = f"""
, cand AS (
  SELECT ticker, model, accuracy, false AS include_ensemble FROM met WHERE model <> 'ensemble'
  UNION ALL SELECT ticker, model, accuracy, true FROM met
), best AS (
  SELECT ticker, include_ensemble, model, accuracy FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, include_ensemble ORDER BY accuracy DESC, {_ORDER_SQL}) AS r
    FROM cand) WHERE r = 1
)
"""

BEST_MODEL_SQL = _HELD_OUT_SQL + _BEST_SQL + "SELECT * FROM best"

SIGNAL_HIT_SQL = _HELD_OUT_SQL + """
SELECT s.ticker, s.bar_date, s.model, s.split, t.target, s.prediction,
       CASE WHEN s.prediction = t.target THEN 1 ELSE 0 END AS hit
FROM scores s JOIN targets t USING (ticker, bar_date)
"""

PREDICTED_SIGNAL_BY_BAR_SQL = _HELD_OUT_SQL + _BEST_SQL + """
SELECT b.ticker, b.bar_date, x.model, s.prediction AS predicted_signal
FROM bars b JOIN best x ON x.ticker = b.ticker AND NOT x.include_ensemble
LEFT JOIN scores s ON s.ticker = b.ticker AND s.bar_date = b.bar_date AND s.model = x.model
"""


def _model_signal_backtest_sql() -> str:
    from tickwise.plans.backtests import _SIGNAL_SQL
    from tickwise.plans.indicators import BUILD_FEATURE_MATRIX_SQL

    strategy = _SIGNAL_SQL[_SIGNAL_SQL.index("), pos AS (") :]
    return (
        _HELD_OUT_SQL
        + _BEST_SQL
        + ", fm AS (" + BUILD_FEATURE_MATRIX_SQL + "\n"
        + """), sig AS (
  SELECT f.ticker, f.bar_date, b.close, coalesce(s.prediction, 0) AS signal, x.model
  FROM fm f JOIN bars b USING (ticker, bar_date)
  JOIN best x ON x.ticker = f.ticker AND NOT x.include_ensemble
  LEFT JOIN scores s ON s.ticker = f.ticker AND s.bar_date = f.bar_date AND s.model = x.model
"""
        + strategy
        + """
SELECT s.ticker, m.model, s.total_return, s.sharpe_ratio, s.max_drawdown, s.final_value
FROM summary s JOIN (SELECT DISTINCT ticker, model FROM sig) m USING (ticker)
"""
    )


MODEL_SIGNAL_BACKTEST_SQL = _model_signal_backtest_sql()
