"""Toxicity of whole texts: boosted trees over a few dense features.

A lexicon of word beginnings that toxic texts use far more than others is
learned from labelled documents, next to a few plain insults. Each text gives
how densely and how strongly it uses the lexicon, how often near a word of
address, and its rates of capitals, punctuation and obfuscated words. The
trees' output is turned into a probability by isotonic regression on documents
that the trees have not seen.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.samples import labelled_sample
from tickwise.llm.text import Words, byte_set, flat, lists, slices, with_columns
from tickwise.workspace import work_root

FIT_ROWS = 16_000
LEXICON_ROWS = 4096
#: Bytes of a word's beginning that the lexicon knows; the last stands for the whole word.
STEMS = (4, 5, 6, 7, 1 << 20)
LETTERS = byte_set((0x61, 0x7A), (0x80, 0xFF))
SYMBOLS = byte_set((0x21, 0x26), (0x2A, 0x2B), (0x30, 0x39), (0x40, 0x40), (0x5F, 0x5F), (0x7C, 0x7C))
#: Words of address in English, German, French and Spanish.
ADDRESS = """you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos
 tú ti usted ustedes vosotros""".split()
#: Plain insults, known without any labels.
INSULTS = """idiot moron stupid loser scum trash pathetic worthless disgusting clown dumb jerk
 dummkopf arschloch idioten crétin connard imbécile idiota estúpido imbécil""".split()
NEAR = 5
STRONG = 2.0
N_FEATURES = 11
_TABLE_BITS = 20


class Lexicon(NamedTuple):
    """Hashes of word beginnings in order, and their weights: of all, and without one half of the documents."""

    stem: np.ndarray
    weight: np.ndarray  # 3 columns


def _hashes(words: list[str]) -> np.ndarray:
    held = Words(pa.array(words), LETTERS)
    return held.hashes(np.arange(len(held.first)), 1, STEMS[-1])


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Word beginnings found in at least three toxic texts and clearly rarer in others."""

    def run(batches):
        for batch in slices(batches):
            words = Words(batch.column("text"), LETTERS)
            if not len(words.first):
                continue
            group = (batch.column("half").to_numpy() * 2 + batch.column("label").to_numpy()).astype(np.int64)
            every = np.arange(len(words.first))
            pairs = np.unique(np.rec.fromarrays((np.tile(words.text, len(STEMS)), np.concatenate([words.hashes(every, 1, n) for n in STEMS])), names="text,stem"))
            stem, k = np.unique(pairs.stem, return_inverse=True)
            n = np.bincount(k * 4 + group[pairs.text], minlength=4 * len(stem)).reshape(-1, 4)
            columns = [pa.array(stem.view(np.int64)), *(pa.array(n[:, j]) for j in range(4))]
            yield pa.RecordBatch.from_arrays(columns, names=["stem", "c0", "t0", "c1", "t1"])

    counts = sample.mapInArrow(run, "stem long, c0 long, t0 long, c1 long, t1 long").groupBy("stem")
    counts = counts.agg(*(F.sum(c).alias(c) for c in ("c0", "t0", "c1", "t1")))
    row = sample.groupBy().pivot("group", [0, 1, 2, 3]).count().na.fill(0).first()
    c0, t0, c1, t1 = (row[k] for k in range(4)) if row else (0, 0, 0, 0)

    def odds(toxic, clean, n_toxic, n_clean):
        return F.log((toxic + 0.5) / (n_toxic + 1)) - F.log((clean + 0.5) / (n_clean + 1))

    both = odds(F.col("t0") + F.col("t1"), F.col("c0") + F.col("c1"), t0 + t1, c0 + c1)
    found = counts.filter("t0 + t1 >= 3").select(
        "stem", both.alias("w"), odds(F.col("t1"), F.col("c1"), t1, c1).alias("w0"), odds(F.col("t0"), F.col("c0"), t0, c0).alias("w1"),
        ((F.col("t0") + F.col("t1")) * both).alias("gain"),
    )
    rows = found.filter("w > 1 and gain > 10").orderBy(F.desc("gain"), "stem").limit(LEXICON_ROWS).collect()
    known = dict.fromkeys(_hashes(INSULTS).tolist(), (4.0, 4.0, 4.0))
    known |= {r.stem % 2**64: (r.w, r.w0, r.w1) for r in rows}
    stem = np.array(sorted(known), np.uint64)
    return Lexicon(stem, np.array([known[x] for x in stem.tolist()]))


def features(texts: pa.Array, lexicon: Lexicon, without: np.ndarray | None = None) -> np.ndarray:
    """The dense features of each text; ``without``: the half whose documents the weights must not know."""
    words = Words(texts, LETTERS)
    n, every = words.n_texts, np.arange(len(words.first))
    weight = np.zeros(len(every))
    column = np.zeros(n, np.int64) if without is None else without + 1
    seen = np.zeros(1 << _TABLE_BITS, bool)
    seen[lexicon.stem >> np.uint64(64 - _TABLE_BITS)] = True
    for size in STEMS if len(every) else ():
        h = words.hashes(every, 1, size)
        at = np.flatnonzero(seen[h >> np.uint64(64 - _TABLE_BITS)])
        k = np.minimum(np.searchsorted(lexicon.stem, h[at]), len(lexicon.stem) - 1)
        at, k = at[lexicon.stem[k] == h[at]], k[lexicon.stem[k] == h[at]]
        np.maximum.at(weight, at, lexicon.weight[k, column[words.text[at]]])
    strong = np.flatnonzero(weight > STRONG)
    address = np.isin(words.hashes(every, 1, STEMS[-1]), _hashes(ADDRESS)) if len(every) else np.zeros(0, bool)
    before = np.concatenate(([0], np.cumsum(address)))
    first = np.concatenate(([0], np.cumsum(words.counts)))
    owner = words.text[strong]
    near = before[np.minimum(strong + NEAR + 1, first[owner + 1])] > before[np.maximum(strong - NEAR, first[owner])]

    def per_text(of: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(of, values, n)

    most = np.zeros(n)
    np.maximum.at(most, words.text, weight)
    count = np.maximum(words.counts, 1)
    data, at = flat(texts)
    held = np.concatenate((data, [0]))
    low = held | 32
    letter = ((low >= 97) & (low <= 122)) | (held >= 128)
    capital = (held >= 65) & (held <= 90)
    mark = (held == 33) | (held == 63)
    hidden = np.zeros(len(held), bool)
    hidden[1:-1] = SYMBOLS[held[1:-1]] & letter[:-2] & letter[2:]
    again = np.zeros(len(held), bool)
    again[2:] = letter[2:] & (held[2:] == held[1:-1]) & (held[2:] == held[:-2])
    size = np.diff(at)

    def rate(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags)))
        return (total[at[1:]] - total[at[:-1]]) / np.maximum(size, 1)

    return np.stack(
        [
            most,
            np.log1p(per_text(owner)),
            per_text(owner) / count,
            per_text(words.text, np.maximum(weight, 0)) / count,
            per_text(owner[near]) / count,
            rate(capital),
            rate(mark),
            rate(~letter[: len(held)] & (held > 32)),
            rate(hidden),
            rate(again),
            np.log1p(words.counts),
        ],
        axis=1,
    )


class Model(NamedTuple):
    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def _raw(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    rows = trees.setFeaturesCol("_vector").setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_both").transform(rows)
    return rows.withColumn("_raw", vector_to_array("_both")[1]).drop("_both", "_vector")


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """Learn from at most ``fit_rows`` documents; ``labels``: ``doc_id`` and ``label``, 1 if toxic.

    If the labels hold one class only, every score is that class.
    """
    work_root(docs.sparkSession)
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    sample = labelled_sample(docs, labels, fit_rows).withColumn("half", half).withColumn("label", F.col("label").cast("long"))
    sample = sample.withColumn("group", F.col("half") * 2 + F.col("label"))
    lexicon = learn_lexicon(sample)

    def passed(batch: pa.RecordBatch) -> list[pa.Array]:
        x = features(batch.column("text"), lexicon, batch.column("half").to_numpy().astype(np.int64))
        return [lists(pa.array(x.ravel()), np.full(len(x), N_FEATURES))]

    rows = with_columns(sample, passed, "_features array<double>", drop=("text",))
    rows = rows.select("doc_id", F.col("label").cast("double").alias("label"), array_to_vector("_features").alias("_vector"))
    rows = rows.coalesce(8).checkpoint()
    share = rows.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return Model(lexicon, None, None, share)
    unseen = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    seen = rows.filter(~unseen)
    if seen.select("label").distinct().count() < 2:
        seen = rows
    trees = GBTClassifier(featuresCol="_vector", maxIter=20, maxDepth=3, stepSize=0.3, seed=42, maxMemoryInMB=64).fit(seen)
    # equal scores are one weighted row: the regression deals rows to tasks by score, and many are equal
    judged = _raw(trees, rows.filter(unseen)).groupBy("_raw").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    mean = judged.agg(F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).first()[0]
    isotonic = IsotonicRegression(featuresCol="_raw", labelCol="label", weightCol="weight")
    calibration = isotonic.fit(judged) if mean is not None and 0 < mean < 1 else None
    return Model(lexicon, trees, calibration, share)


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic.

    A column of that name is replaced. Null and empty texts are scored as
    texts without words. If the labels put aside for calibration hold one class
    only, the trees' own probability is the score.
    """
    if model.trees is None:
        return docs.withColumn("score", F.lit(float(model.base_rate)))
    held = docs.sparkSession.sparkContext.broadcast(tuple(model.lexicon))

    def passed(batch: pa.RecordBatch) -> list[pa.Array]:
        x = features(batch.column(text), Lexicon(*held.value))
        return [lists(pa.array(x.ravel()), np.full(len(x), N_FEATURES))]

    rows = with_columns(docs.drop("score"), passed, "_features array<double>")
    rows = _raw(model.trees, rows.withColumn("_vector", array_to_vector("_features")).drop("_features"))
    if model.calibration is None:
        return rows.withColumnRenamed("_raw", "score")
    return model.calibration.setFeaturesCol("_raw").setPredictionCol("score").transform(rows).drop("_raw")
