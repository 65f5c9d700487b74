"""Flat views of text columns, for vectorised work inside Arrow passes.

A slice of a text column is handled as one byte array. Words are ranges in
it, and a prefix sum gives the 64-bit hash of any range in constant time, so
that hashing every word, stem or word window of a slice takes a few numpy
calls whatever the number of texts.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20
#: ASCII bytes in lower case, others as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_VALUE_OF_BYTE = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)


def worker_state(name: str, make: Callable[[], Any]) -> Any:
    """An object kept for the life of the Python worker, which Spark reuses for later tasks."""
    held = vars(sys).setdefault("_tickwise_worker_state", {})
    if name not in held:
        held[name] = make()
    return held[name]


def with_columns(df: DataFrame, passed: Callable, fields: str, drop: tuple[str, ...] = (), most: int = SLICE_BYTES) -> DataFrame:
    """``df`` with the columns that ``passed`` computes for each Arrow slice.

    ``passed(batch)`` returns one array for each field of the DDL string
    ``fields``. A column of ``df`` with the name of a new one is replaced.
    ``drop`` names columns that ``passed`` reads but the result leaves out;
    ``most`` is the size of a slice in bytes.
    """
    new = T.StructType.fromDDL(fields)
    df = df.drop(*(n for n in new.names if n not in drop))
    keep = [f for f in df.schema.fields if f.name not in drop]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most):
            columns = [batch.column(f.name) for f in keep] + list(passed(batch))
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in keep] + new.names)

    return df.mapInArrow(run, T.StructType(keep + new.fields))


def slices(batches: Iterator[pa.RecordBatch], most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows into slices of about ``most`` bytes; a larger row stands alone."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        size = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
                size += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts in one array, and where each text begins and ends; null is empty."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).view(np.int8)))
    return edge[::2], edge[1::2]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    held = worker_state("powers", dict)
    if len(held.get("up", ())) < n:
        size = max(n, SLICE_BYTES + (1 << 16))
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            held[name] = np.cumprod(factors)
    return held["up"][:n], held["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words:
    """The words of many texts: maximal runs of the bytes marked in ``word_bytes``, within one text.

    ``first``/``last``: byte range of each word in ``data``; ``text``: the
    text it belongs to; ``counts``: words of each text.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray, lower: bool = True) -> None:
        raw, at = flat(texts)
        self.n_texts = len(texts)
        # one separator after each text keeps words of neighbours apart
        self.data = np.zeros(len(raw) + self.n_texts, np.uint8)
        inside = np.ones(len(self.data), bool)
        inside[at[1:] + np.arange(self.n_texts)] = False
        self.data[inside] = LOWER[raw] if lower else raw
        self.at = at + np.arange(self.n_texts + 1)
        self.first, self.last = runs(word_bytes[self.data] & inside)
        self.text = np.searchsorted(self.at, self.first, side="right") - 1
        self.counts = np.bincount(self.text, minlength=self.n_texts)

    def _sums(self) -> np.ndarray:
        """Prefix sums over the word bytes alone, each word followed by one separator."""
        if not hasattr(self, "_sum"):
            length = self.last - self.first
            self.begin = np.concatenate(([0], np.cumsum(length + 1)))[:-1]
            self.end = self.begin + length
            packed = np.full(int(length.sum()) + len(length), 32, np.uint8)
            keep = np.ones(len(packed), bool)
            keep[self.end] = False
            inside = np.zeros(len(self.data) + 1, np.int8)
            inside[self.first] += 1
            inside[self.last] -= 1
            packed[keep] = self.data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]
            up, self._down = _powers(len(packed) + 1)
            self._sum = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUE_OF_BYTE[packed] * up[:-1])))
        return self._sum

    def hashes(self, first: np.ndarray, words: int = 1, most_bytes: int | None = None) -> np.ndarray:
        """Hash of ``words`` words from each word index in ``first``; of their first ``most_bytes`` bytes, if set."""
        s = self._sums()
        a, b = self.begin[first], self.end[first + words - 1]
        if most_bytes is not None:
            b = np.minimum(b, a + most_bytes)
        return mix((s[b] - s[a]) * self._down[a])

    def windows(self, words: int) -> np.ndarray:
        """Word indexes from which ``words`` words of one text follow."""
        n = len(self.first) - words + 1
        if n <= 0:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.text[:n] == self.text[words - 1 :])


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for a, b in ranges:
        table[a : b + 1] = True
    return table


def lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Consecutive ``values`` as one list for each count."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), values)
