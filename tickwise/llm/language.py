"""Language identification of whole texts and of the spans in mixed ones.

Each word's script leaves only the languages written in it. The candidates
score the word by its letter trigrams, and a Viterbi pass finds the labelling
of all words with the best total, where each change of language costs
``SWITCH``. So a stray foreign word changes nothing, a foreign passage does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.samples import labelled_sample
from tickwise.llm.text import Words, byte_set, lists, slices, with_columns

SWITCH = 12.0
FIT_ROWS = 20_000
SLICE = 4 << 20
UNKNOWN = "und"
FEATURES = 1 << 16
LETTERS = byte_set((0x61, 0x7A), (0x80, 0xFF))
#: First and last code point of blocks with letters of one script.
SCRIPTS = [
    ("latin", 0x41, 0x24F), ("latin", 0x1E00, 0x1EFF), ("greek", 0x370, 0x3FF), ("greek", 0x1F00, 0x1FFF),
    ("cyrillic", 0x400, 0x52F), ("armenian", 0x530, 0x58F), ("hebrew", 0x590, 0x5FF), ("arabic", 0x600, 0x6FF),
    ("arabic", 0x750, 0x77F), ("devanagari", 0x900, 0x97F), ("bengali", 0x980, 0x9FF), ("tamil", 0xB80, 0xBFF),
    ("thai", 0xE00, 0xE7F), ("georgian", 0x10A0, 0x10FF), ("hangul", 0x1100, 0x11FF), ("hangul", 0xAC00, 0xD7AF),
    ("kana", 0x3040, 0x30FF), ("han", 0x3400, 0x9FFF),
]
NAMES = ["other", *dict.fromkeys(name for name, _, _ in SCRIPTS)]
#: A language uses a script that holds this share of its words.
USED = 0.01
FIELDS = "lang_pred string, score double, spans array<struct<first_word:long,words:long,lang:string>>"


def word_scripts(words: Words) -> np.ndarray:
    """The script of each word: that of its first letter beyond ASCII, if that isn't Latin, else Latin."""
    at = np.flatnonzero(words.data >= 0xC0)
    after = np.concatenate((words.data, np.zeros(3, np.uint8))).astype(np.int32)
    b0, b1, b2 = after[at], after[at + 1] & 63, after[at + 2] & 63
    code = np.where(b0 < 0xE0, (b0 & 31) << 6 | b1, np.where(b0 < 0xF0, (b0 & 15) << 12 | b1 << 6 | b2, 0x10000))
    script = np.zeros(len(at), np.int8)
    for name, a, b in SCRIPTS:
        script[(code >= a) & (code <= b)] = NAMES.index(name)
    out = np.full(len(words.first), NAMES.index("latin"), np.int8)
    strange = script != NAMES.index("latin")
    owner = np.searchsorted(words.first, at[strange], side="right") - 1
    out[owner[::-1]] = script[strange][::-1]
    return out


def trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A hashed trigram around every byte of every word, and where each word's begin."""
    size = words.last - words.first
    begin = np.cumsum(size) - size
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.first] += 1
    inside[words.last] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).view(bool)
    d = np.concatenate(([0], np.where(inside, words.data, 0), [0])).astype(np.uint32)
    code = (d[:-2] * np.uint32(0x9E3779B1)) ^ (d[1:-1] * np.uint32(0x85EBCA77)) ^ (d[2:] * np.uint32(0xC2B2AE3D))
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x27D4EB2F)
    return (code[inside] >> np.uint32(16)).astype(np.int32), begin


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, their trigram log-probabilities, and the scripts each uses.

    ``labels``: ``doc_id`` and ``label``, the language. Learns from at most
    ``fit_rows`` documents.
    """

    def run(batches):
        for batch in slices(batches):
            words = Words(batch.column("text"), LETTERS)
            code, begin = trigrams(words)
            if not len(begin):
                continue
            langs, of_text = np.unique(batch.column("label").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            of_word = of_text[words.text]
            of_byte = np.repeat(of_word, words.last - words.first)
            for k, lang in enumerate(langs):
                n = np.bincount(code[of_byte == k], minlength=FEATURES)
                scripts = np.bincount(word_scripts(words)[of_word == k], minlength=len(NAMES))
                n = np.concatenate((n, scripts))
                seen = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(seen)), pa.array(seen), pa.array(n[seen])], names=["lang", "feature", "n"]
                )

    sample = labelled_sample(docs, labels.withColumn("label", F.col("label").cast("string")), fit_rows)
    counts = sample.mapInArrow(run, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    langs, row = np.unique(table.column("lang").to_numpy().astype(str), return_inverse=True)
    n = np.zeros((len(langs), FEATURES + len(NAMES)))
    n[row, table.column("feature").to_numpy()] = table.column("n").to_numpy()
    grams, scripts = n[:, :FEATURES] + 0.1, n[:, FEATURES:]
    log = np.log(grams / grams.sum(1, keepdims=True)).astype(np.float32)
    return langs.tolist(), log, scripts > USED * scripts.sum(1, keepdims=True)


def best_path(scores: np.ndarray, counts: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of each word that maximises every text's scores less ``switch`` a change.

    All texts advance together, word by word, the longest first in order.
    """
    order = np.argsort(-counts, kind="stable")
    begin = (np.cumsum(counts) - counts)[order]
    size = counts[order]
    active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
    value = np.zeros((len(size), scores.shape[1]), np.float32)
    came = np.empty(scores.shape, np.int16)  # the language before, if this word has that of the column
    own = np.arange(scores.shape[1], dtype=np.int16)
    for t, n in enumerate(active):
        v = value[:n]
        top = v.argmax(1)
        change = v[np.arange(n), top][:, None] - switch
        at = begin[:n] + t
        came[at] = np.where(v >= change, own, top[:, None])
        np.maximum(v, change, out=v)
        v += scores[at]
    path = np.zeros(len(scores), np.int16)
    state = value.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        path[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return path


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``spans``; columns of those names are replaced.

    ``lang_pred`` holds the most letters of the text, ``score`` is its share
    of them, ``spans`` are the runs of words in one language. A text that is
    null or has no letter is ``und`` with score 0. Words in a script that no
    known language uses count as letters that speak for none. Without any language to learn from, all
    texts are ``und``.
    """
    langs, log, uses = model
    held = docs.sparkSession.sparkContext.broadcast((log, uses))
    if not langs:
        none = {"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)}
        return docs.withColumns(none | {"spans": F.lit(None).cast("array<struct<first_word:long,words:long,lang:string>>")})
    names = np.array([*langs, UNKNOWN], object)

    def passed(batch: pa.RecordBatch) -> list[pa.Array]:
        log, uses = held.value
        words = Words(batch.column(text), LETTERS)
        code, begin = trigrams(words)
        scores, known = np.zeros((len(words.first), len(langs)), np.float32), np.zeros(len(words.first), bool)
        if len(begin):
            script = word_scripts(words)
            for k in range(len(langs)):
                scores[:, k] = np.add.reduceat(log[k][code], begin)
                scores[:, k][~uses[k][script] & uses[:, script].any(0)] = -1e4
            known = uses[:, script].any(0)
            scores[~known] = 0
        path = best_path(scores, words.counts)
        size = words.last - words.first
        letters = np.bincount(words.text * len(langs) + path, size * known, words.n_texts * len(langs)).reshape(-1, len(langs))
        best, total = letters.argmax(1), np.bincount(words.text, size, words.n_texts)
        share = letters.max(1, initial=0) / np.maximum(total, 1)
        ascii_letters = np.add.reduceat((words.data >= 97) & (words.data <= 122), words.at[:-1], dtype=np.int64)
        for i in np.flatnonzero(ascii_letters == 0):
            if not any(c.isalpha() for c in batch.column(text)[int(i)].as_py() or ""):
                best[i], share[i] = len(langs), 0
        edge = np.flatnonzero(np.concatenate(([True], (path[1:] != path[:-1]) | (words.text[1:] != words.text[:-1])))[: len(path)])
        owner = words.text[edge]
        first = edge - (np.cumsum(words.counts) - words.counts)[owner]
        spans = pa.StructArray.from_arrays(
            [pa.array(first), pa.array(np.diff(np.append(edge, len(path)))), pa.array(names[path[edge]], pa.string())],
            names=["first_word", "words", "lang"],
        )
        return [pa.array(names[best], pa.string()), pa.array(share), lists(spans, np.bincount(owner, minlength=words.n_texts))]

    return with_columns(docs, passed, FIELDS, most=SLICE)
