"""Text quality by a support vector machine over naive Bayes features.

A text is the set of its n-grams: hashed byte trigrams, and runs of one word
repeated. Each indicator is scaled by the log-ratio of the classes' n-gram
counts, and a linear hinge-loss model is fitted to the scaled indicators by
dual coordinate descent. Both learn from a bounded sample of labelled texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.samples import labelled_sample
from tickwise.llm.text import Words, byte_set, flat, lists, with_columns

FIT_ROWS = 8_000
TRIGRAMS = 1 << 16
#: Lengths of runs of one repeated word that are n-grams of their own.
REPEATS = (2, 3, 5, 9)
N_FEATURES = TRIGRAMS + len(REPEATS)
COST = 1.0
PASSES = 15
#: Turns margins into probabilities.
STEEPNESS = 3.0
NOT_SPACE = byte_set((0x21, 0xFF))


def ngrams(texts: pa.Array) -> list[np.ndarray]:
    """The distinct n-grams of each text, in order."""
    data, at = flat(texts)
    kind = data.copy()
    kind[(data >= 48) & (data <= 57)] = 48  # all digits are alike
    d = np.concatenate((kind, [0, 0])).astype(np.uint32)
    code = (d[:-2] * np.uint32(0x9E3779B1)) ^ (d[1:-1] * np.uint32(0x85EBCA77)) ^ (d[2:] * np.uint32(0xC2B2AE3D))
    code = ((code ^ (code >> np.uint32(15))) * np.uint32(0x27D4EB2F)) >> np.uint32(16)
    words = Words(texts, NOT_SPACE)
    repeated = np.zeros((len(texts), len(REPEATS)), bool)
    if len(words.first):
        h = words.hashes(np.arange(len(words.first)))
        same = np.concatenate(([0], np.cumsum((h[1:] == h[:-1]) & (words.text[1:] == words.text[:-1]))))
        for k, n in enumerate(REPEATS):
            repeated[words.text[np.flatnonzero(same[n - 1 :] - same[: len(same) - n + 1] == n - 1)], k] = True
    out, seen = [], np.zeros(N_FEATURES, bool)
    for i, (a, b) in enumerate(zip(at, at[1:])):
        own = code[a : max(a, b - 2)]
        seen[own] = True
        seen[TRIGRAMS:] = repeated[i]
        found = np.flatnonzero(seen)
        seen[found] = False
        out.append(found.astype(np.int32))
    return out


class Model(NamedTuple):
    weight: np.ndarray  # of each n-gram, the log-count ratio included
    ratio: np.ndarray
    bias: float


def fit_vectors(rows: list[np.ndarray], label: np.ndarray) -> Model:
    """The model for texts given as n-gram sets, with labels 0 and 1."""
    up, down = np.ones(N_FEATURES), np.ones(N_FEATURES)
    for row, good in zip(rows, label):
        (up if good else down)[row] += 1
    ratio = np.log(up / up.sum()) - np.log(down / down.sum())
    x = [r / max(np.linalg.norm(r), 1e-9) for r in (ratio[row] for row in rows)]
    y = np.where(label == 1, 1.0, -1.0)
    # either class counts as much as the other in total
    most = COST * len(y) / (2 * np.where(y > 0, max((y > 0).sum(), 1), max((y < 0).sum(), 1)))
    weight, bias, alpha = np.zeros(N_FEATURES), 0.0, np.zeros(len(y))
    square = np.array([v @ v + 1 for v in x])
    rng = np.random.default_rng(42)
    for _ in range(PASSES):
        for i in rng.permutation(len(y)):
            slope = y[i] * (weight[rows[i]] @ x[i] + bias) - 1
            new = min(max(alpha[i] - slope / square[i], 0.0), most[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                weight[rows[i]] += step * x[i]
                bias += step
                alpha[i] = new
    return Model(weight * ratio, ratio, bias)


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """Learn from at most ``fit_rows`` documents; ``labels``: ``doc_id`` and ``label``, 1 if good.

    With no labels every score is one half.
    """

    def passed(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = ngrams(batch.column("text"))
        return [lists(pa.array(np.concatenate(rows)), np.array([len(r) for r in rows]))]

    sample = with_columns(labelled_sample(docs, labels, fit_rows), passed, "ngrams array<int>", drop=("text",))
    table = sample.select("doc_id", "label", "ngrams").toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    column = table.column("ngrams").combine_chunks()
    rows = np.split(column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())[:-1]) if len(column) else []
    return fit_vectors(rows, table.column("label").to_numpy())


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1 and over one half for texts judged good.

    A column of that name is replaced. Null and empty texts have no n-grams
    and get the model's bias.
    """
    held = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def passed(batch: pa.RecordBatch) -> list[pa.Array]:
        weight, ratio, bias = held.value
        square = ratio * ratio
        margin = [weight[r].sum() / max(square[r].sum(), 1e-18) ** 0.5 + bias for r in ngrams(batch.column(text))]
        return [pa.array(1 / (1 + np.exp(-STEEPNESS * np.array(margin, float))))]

    return with_columns(docs, passed, "score double")
