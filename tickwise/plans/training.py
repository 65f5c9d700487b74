"""Model training jobs: split, scale, balance, fit, score and evaluate.

The train/test split of a bar is the one recorded with its landed scores,
so models trained here are evaluated on the same held-out bars as the
landed runs. ``train_symbol_models``, ``train_pooled_models`` and
``train_and_store`` take every ticker and draw their own stratified split.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import adaboost as ada
from tickwise.operators import boosting, forests, neighbors, pool, prep, tree_models
from tickwise.operators import evaluation as ev
from tickwise.operators.indicators import BAR_FIELDS, indicator_table
from tickwise.operators.tree_models import TREES
from tickwise.plans.bars import curated_bars
from tickwise.plans.indicators import build_feature_matrix, feature_matrix
from tickwise.plans.scores import best_model as landed_best_model
from tickwise.schema import BASE_MODELS
from tickwise.sources import tables
from tickwise.workspace import new_run_dir, work_root

KEY = ["ticker", "bar_date"]


def scored_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows of the tickers that have landed scores.

    The ticker filter is applied to the bars before the indicators, which
    need each ticker's whole history, so unscored tickers cost nothing.
    """
    scored = tables.model_scores(spark, root).select("ticker").distinct()
    bars = curated_bars(spark, root).join(scored, "ticker", "left_semi")
    return feature_matrix(indicator_table(bars.select(*BAR_FIELDS)))


def split_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with the split recorded in the landed scores; bars without scores are left out."""
    splits = prep.splits_from_scores(tables.model_scores(spark, root))
    return scored_feature_rows(spark, root).join(splits, KEY)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as a table of this run and read back, for those that several steps read."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _stored_scaler(rows: DataFrame) -> DataFrame:
    """Each ticker's scaler, written as a table: what scales the training rows later scales the rows to score."""
    return stored(prep.scaler_stats(rows), "feature_scaler")


def _standardized(spark: SparkSession, root: str) -> DataFrame:
    rows = stored(split_feature_rows(spark, root), "feature_rows")
    return prep.standardize(rows, prep.scaler_stats(rows))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """80/20 per-ticker split of the complete feature rows, class shares kept, seed 42."""
    work_root(spark)
    # read for the class counts and again for the draw; without the features it is a small table
    rows = build_feature_matrix(spark, root).select(*KEY, "target").checkpoint()
    return prep.stratified_split(rows).select(*KEY, "target", "split")


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Z-scored features with each ticker's training statistics."""
    z = _standardized(spark, root)
    return z.select(*KEY, "split", "target", "features")


def scaler_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Store each ticker's scaler: training mean, scale and row count per feature."""
    return prep.scaler_long(_stored_scaler(split_feature_rows(spark, root)))


def balanced(z: DataFrame) -> DataFrame:
    """The training rows of ``z`` with synthetic rows of the smaller classes."""
    return prep.smote(z.where(F.col("split") == "train"))


def smote_balance(spark: SparkSession, root: str) -> DataFrame:
    """Standardised training rows with synthetic minority rows up to the majority count."""
    z = _standardized(spark, root)
    return balanced(z).select("ticker", "bar_date", "target", "synthetic", "features")


def build_pooled_training_set(spark: SparkSession, root: str) -> DataFrame:
    """One training set over all tickers: split as one pool, scaled per ticker, smaller classes grown with synthetic rows.

    Scales come from each ticker's training rows; a ticker without any is left out. Test rows affect no other row.
    """
    path = new_run_dir(spark, "pooled_training_set")
    build_feature_matrix(spark, root).write.parquet(f"{path}/features")
    rows = pool.pooled_split(spark.read.parquet(f"{path}/features"))
    prep.scaler_stats(rows).write.parquet(f"{path}/scaler")
    # one row per ticker: scaling again for each read writes less than a second copy of all rows
    scaled = prep.standardize(rows, F.broadcast(spark.read.parquet(f"{path}/scaler"))).select(*KEY, "target", "split", "features")
    synthetic = pool.pooled_smote(scaled.where(F.col("split") == "train").drop("split"))
    both = scaled.withColumn("synthetic", F.lit(False)).unionByName(
        synthetic.withColumns({"split": F.lit("train"), "synthetic": F.lit(True)})
    )
    return both.select(*KEY, "target", "split", "synthetic", "features")


#: What fits each model that is a set of trees, per ticker and for all tickers at once. KNN keeps its training rows instead.
TREE_FITS = {
    "random_forest": forests.random_forest,
    "decision_tree": forests.decision_tree,
    "boosted_trees": boosting.boosted_trees,
    "adaboost": ada.adaboost,
}
POOLED_TREE_FITS = {
    "random_forest": partial(forests.random_forest, by_ticker=False),
    "decision_tree": partial(forests.decision_tree, by_ticker=False),
    "boosted_trees": partial(boosting.boosted_trees, by_ticker=False),
    "adaboost": ada.pooled_adaboost,
}


def store_models(train: DataFrame, path: str, models: list[str] = BASE_MODELS, pooled: bool = False) -> None:
    """Fit ``models`` on the balanced rows of ``train`` and write them as tables under ``path``.

    ``trees`` holds one row per tree and ``neighbours`` the rows among which KNN searches, which are
    also the copy that every fit reads. The fits run side by side.
    """
    fits = POOLED_TREE_FITS if pooled else TREE_FITS
    train.select("ticker", "bar_date", "target", "synthetic", "features").write.parquet(f"{path}/neighbours")
    train = train.sparkSession.read.parquet(f"{path}/neighbours")

    def store(model: str) -> None:
        fits[model](train).drop("model").write.parquet(f"{path}/trees/model={model}")

    trees = [m for m in models if m in fits]
    with ThreadPoolExecutor(max_workers=max(1, len(trees))) as pool:
        list(pool.map(store, trees))


def score_stored(
    rows: DataFrame, path: str, models: list[str] = BASE_MODELS, chosen: DataFrame | None = None, pooled: bool = False
) -> DataFrame:
    """Standardised ``rows`` scored by the models stored under ``path``: ``(ticker, bar_date, model, prediction, probability)``.

    Nothing is fitted. ``chosen`` (ticker, model) names the models that count for a ticker; without it, all do.
    """
    spark, parts = rows.sparkSession, []
    trees = [m for m in models if m != "knn"]
    if trees:
        stored = spark.read.schema(TREES).parquet(f"{path}/trees").where(F.col("model").isin(trees))
        if chosen is not None:
            stored = stored.join(chosen, ["ticker", "model"], "left_semi")
        parts.append(tree_models.score_pooled(stored, rows) if pooled else tree_models.score(stored, rows))
    if "knn" in models:
        near = spark.read.parquet(f"{path}/neighbours")
        own = rows
        if chosen is not None:
            own = rows.join(chosen.where("model = 'knn'"), "ticker", "left_semi")
        search = neighbors.pooled_knn_classify if pooled else neighbors.knn_classify
        parts.append(search(near, own).withColumn("model", F.lit("knn")))
    return reduce(DataFrame.unionByName, parts).select(*KEY, "model", "prediction", "probability")


SCORED_COLUMNS = ["ticker", "bar_date", "model", "split", "target", "prediction", "probability"]


def _label(scored: DataFrame, rows: DataFrame) -> DataFrame:
    return scored.join(rows.select(*KEY, "split", "target"), KEY).select(*SCORED_COLUMNS)


def held_out_scores(z: DataFrame, models: list[str] = BASE_MODELS, pooled: bool = False) -> DataFrame:
    """Fit ``models`` on the balanced training rows of ``z`` and score its test rows."""
    work_root(z.sparkSession)
    z = z.checkpoint()
    path = new_run_dir(z.sparkSession, "models")
    store_models(balanced(z), path, models, pooled)
    test = z.where(F.col("split") == "test")
    return _label(score_stored(test, path, models, pooled=pooled), test)


def _job(model: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return held_out_scores(_standardized(spark, root), [model])

    run.__name__ = model
    run.__doc__ = f"Per ticker, fit {model.replace('_', ' ')} on balanced training rows and score held-out rows."
    return run


random_forest = _job("random_forest")
decision_tree = _job("decision_tree")
boosted_trees = _job("boosted_trees")
knn_classify = _job("knn")
adaboost = _job("adaboost")


def approx_knn_classify(spark: SparkSession, root: str) -> DataFrame:
    """KNN of held-out rows with LSH candidates, exact search for rows LSH leaves short."""
    z = stored(_standardized(spark, root), "standardized_rows")
    test = z.where(F.col("split") == "test")
    return _label(neighbors.approx_knn_classify(stored(balanced(z), "balanced_rows"), test).withColumn("model", F.lit("knn")), test)


def evaluate(scores: DataFrame) -> DataFrame:
    """Leaderboard of held-out metrics with the best model flagged, per ticker.

    The scores are stored first: several branches read them, and each would
    otherwise run the learners again.
    """
    work_root(scores.sparkSession)
    scores = scores.checkpoint()
    held = ev.held_out(scores.drop("target"), scores.select(*KEY, "target").distinct())
    board = ev.leaderboard(ev.metrics(ev.confusion_counts(held)))
    best = ev.best_models(ev.metrics(ev.confusion_counts(held))).where(~F.col("include_ensemble"))
    flagged = board.join(best.select("ticker", F.col("model").alias("_best")), "ticker", "left")
    return flagged.select(
        "ticker", "model", "held_out", "accuracy", "precision", "recall", "f1", "rank",
        (F.col("model") == F.col("_best")).alias("best_base_model"),
    )


def _own_split(spark: SparkSession, root: str) -> DataFrame:
    """Standardised feature rows of every ticker, with a stratified split that needs no landed scores."""
    rows = prep.stratified_split(stored(build_feature_matrix(spark, root), "feature_rows"))
    return prep.standardize(rows, prep.scaler_stats(rows))


def held_out_board(z: DataFrame, models: list[str] = BASE_MODELS, pooled: bool = False) -> DataFrame:
    """Fit all models on the balanced training rows of ``z`` and compare them, and their soft vote, on its test rows."""
    scores = held_out_scores(z, models, pooled)
    return evaluate(ev.with_ensemble(scores).join(scores.select(*KEY, "target").distinct(), KEY))


def train_symbol_models(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker with complete bars: stratified split, scaling, SMOTE, five models and the ensemble, metrics."""
    return held_out_board(_own_split(spark, root))


def train_pooled_models(spark: SparkSession, root: str) -> DataFrame:
    """The five classifiers over all tickers at once; held-out metrics per ticker.

    Each is fitted once over the pooled, per-ticker standardised training
    rows, so the number of fits does not grow with the universe.
    """
    return held_out_board(_own_split(spark, root), pooled=True)


def score_history(spark: SparkSession, root: str) -> DataFrame:
    """Every complete bar scored by its ticker's best base model, scaled with its stored training scaler."""
    complete = stored(scored_feature_rows(spark, root), "feature_rows")
    rows = complete.join(prep.splits_from_scores(tables.model_scores(spark, root)), KEY)
    scaler = _stored_scaler(rows)
    best = landed_best_model(spark, root).where(~F.col("include_ensemble")).select("ticker", "model").checkpoint()
    train, path = balanced(prep.standardize(rows, scaler)).checkpoint(), new_run_dir(spark, "models")
    for model in BASE_MODELS:
        store_models(train.join(best.where(F.col("model") == model), "ticker", "left_semi"), f"{path}/{model}", [model])
    complete = prep.standardize(complete, scaler).checkpoint()
    parts = [score_stored(complete, f"{path}/{model}", [model], best) for model in BASE_MODELS]
    return reduce(DataFrame.unionByName, parts)


def train_and_store(bars: DataFrame, path: str, models: list[str] = BASE_MODELS) -> None:
    """Train every model for each ticker of the curated ``bars``: its scaler, its split and the models go to ``path``."""
    work_root(bars.sparkSession)
    rows = stored(feature_matrix(indicator_table(bars.select(*BAR_FIELDS))), "feature_rows")
    rows = prep.stratified_split(rows).checkpoint()
    rows.select(*KEY, "split").write.parquet(f"{path}/split")
    prep.scaler_stats(rows).write.parquet(f"{path}/scaler")
    scaler = bars.sparkSession.read.parquet(f"{path}/scaler")
    store_models(balanced(prep.standardize(rows, scaler)), path, models)


def score_bars(bars: DataFrame, path: str, models: list[str] = BASE_MODELS) -> DataFrame:
    """All complete bars of ``bars`` scored by the models that ``train_and_store`` left in ``path``; nothing is fitted.

    Returns the columns of curated scores. ``split`` tells the bars that the models were trained on from
    those held out; bars that came later are held out too.
    """
    spark = bars.sparkSession
    rows = feature_matrix(indicator_table(bars.select(*BAR_FIELDS)))
    z = prep.standardize(rows, spark.read.parquet(f"{path}/scaler")).checkpoint()
    split = F.coalesce("split", F.lit("test")).alias("split")
    scored = score_stored(z, path, models).join(spark.read.parquet(f"{path}/split"), KEY, "left")
    return scored.select(*KEY, "model", split, "prediction", "probability")
