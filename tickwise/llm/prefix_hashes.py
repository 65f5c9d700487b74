"""Document fingerprints from prefix hashes.

A text's prefix array holds the polynomial hash of each of its beginnings, modulo a prime.
The difference of two entries gives the hash of the span between them, so any two spans of
the same length are compared in constant time, and the longest common extension of
two places is found by binary search.

A document's fingerprint is a sketch of the hashes of all its spans of ``SPAN`` characters: each hash
belongs to one of ``SLOTS`` slots, and a slot keeps one byte of its least hash. The share of slots in which two
fingerprints agree estimates how much the documents' sets of spans overlap (the Jaccard index), with a
standard error below 0.05.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwise.llm.text import mix, with_columns, worker_state

#: 2**31 - 1. Two bases give 62 bits, too many for chance collisions within a pair of texts.
PRIME = np.uint64((1 << 31) - 1)
BASES = (1_234_567_891, 987_654_321)
SPAN = 16
SLOTS = 128
#: Characters hashed at a time; longer texts are cut into overlapping blocks.
BLOCK = 1 << 16
LOW, SHIFT = np.uint64((1 << 32) - 1), np.uint64(31)


def reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, for values below 2**62."""
    x = (x & PRIME) + (x >> SHIFT)
    return np.minimum(x, x - PRIME)  # the difference wraps around to a large number below the prime


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, kept for the life of the worker."""
    held = worker_state("prime powers", dict)
    if base not in held or len(held[base]) < n:
        found = np.ones(1, np.uint64)
        while len(found) < n:
            found = np.concatenate((found, reduced(found * np.uint64(pow(base, len(found), int(PRIME))))))
        held[base] = found
    return held[base][:n]


class PrefixHashes:
    """The prefix array of a sequence of code points below 2**31."""

    def __init__(self, codes: np.ndarray) -> None:
        self.size = len(codes)
        codes, self.sums, self.down = codes.astype(np.uint64) + np.uint64(1), [], []
        for base in BASES:
            terms = reduced(codes * _powers(base, self.size))
            self.sums.append(np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms) % PRIME)))
            self.down.append(_powers(pow(base, -1, int(PRIME)), self.size + 1))

    def span(self, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """The hash of the ``length`` code points from each place in ``first``."""
        first = np.asarray(first)
        parts = [reduced(reduced(s[first + length] + PRIME - s[first]) * d[first]) for s, d in zip(self.sums, self.down)]
        return (parts[0] << SHIFT) | parts[1]


def longest_common_extension(a: PrefixHashes, i: np.ndarray, b: PrefixHashes, j: np.ndarray) -> np.ndarray:
    """How many code points are equal from place ``i`` of ``a`` and place ``j`` of ``b`` on, by binary search."""
    i, j = np.atleast_1d(i), np.atleast_1d(j)
    low, high = np.zeros(len(i), np.int64), np.minimum(a.size - i, b.size - j)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = a.span(i, middle) == b.span(j, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def common_start(a: str, b: str) -> int:
    """The number of characters with which both texts begin, found block by block."""
    found = 0
    while True:
        x, y = (PrefixHashes(code_points(t[found : found + BLOCK])) for t in (a, b))
        same = int(longest_common_extension(x, 0, y, 0)[0])
        found += same
        if same < BLOCK:
            return found


def code_points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le"), "<u4")


def sketches(texts: list[str | None]) -> np.ndarray:
    """The fingerprint of each text as a row of ``SLOTS`` bytes; a text without characters has zeros.

    Texts shorter than ``SPAN`` count as one span.
    """
    least = np.full(len(texts) * SLOTS, np.uint64(2**64 - 1))
    codes = [code_points(t) for t in texts]

    def add(number: np.ndarray, hashes: np.ndarray) -> None:
        hashes = mix(hashes)
        np.minimum.at(least, number * SLOTS + (hashes >> np.uint64(57)).astype(np.int64), hashes & np.uint64((1 << 57) - 1))

    start, held = 0, 0
    for i, own in enumerate(codes):
        held += len(own)
        if held < BLOCK and i + 1 < len(codes):
            continue
        # short texts share an array; a span belongs to the text in which it starts and ends
        sizes = np.array([len(c) for c in codes[start : i + 1]], np.int64)
        joined = np.concatenate(codes[start : i + 1])
        ends = np.cumsum(sizes)
        for first in range(0, len(joined), BLOCK):
            block = PrefixHashes(joined[first : first + BLOCK + SPAN - 1])
            at = np.arange(max(0, min(BLOCK, block.size - SPAN + 1)))
            number = np.searchsorted(ends, at + first, side="right")
            whole = at + first + SPAN <= ends[number] if len(at) else np.zeros(0, bool)
            add(number[whole] + start, block.span(at[whole], SPAN))
        for number in np.flatnonzero((sizes > 0) & (sizes < SPAN)):
            short = codes[start + number]
            add(np.array([start + number]), PrefixHashes(short).span(np.zeros(1, np.int64), len(short)))
        start, held = i + 1, 0
    least = least.reshape(len(texts), SLOTS)
    return np.where(least == np.uint64(2**64 - 1), 0, least % np.uint64(255) + np.uint64(1)).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of the slots in use in which sketches agree, row by row; 1 for two texts without characters."""
    used = ((a > 0) | (b > 0)).sum(axis=1)
    return np.where(used == 0, 1.0, ((a == b) & (a > 0)).sum(axis=1) / np.maximum(used, 1))


def _hex(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in rows], pa.string())


def _sketch(texts: pa.Array) -> np.ndarray:
    """Fingerprints read from a column of their hexadecimal form; null counts as a text without characters."""
    return np.frombuffer(b"".join(bytes.fromhex(t or "00" * SLOTS) for t in texts.to_pylist()), np.uint8).reshape(-1, SLOTS)


def fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole ``text`` in column ``name``, as hexadecimal digits.

    Equal texts have equal fingerprints; null counts as an empty text. Each row stays, repeated ones
    too, with all its columns; an earlier column ``name`` is replaced. Rows are not shuffled.
    """
    return with_columns(docs, lambda batch: [_hex(sketches(batch.column(text).to_pylist()))], f"{name} string")


def compare(
    rows: DataFrame, text: str, edited: str, fingerprint: str, others: tuple[str, ...] = (), drop: tuple[str, ...] = ()
) -> DataFrame:
    """Compare each ``text`` with a changed version of it, ``edited``, in one pass.

    Adds ``edited_fingerprint``; ``near_edited``, the likeness (0 to 1) of the column ``fingerprint`` to it;
    ``same_start``, the number of characters with which both texts begin; and ``near_<name>`` for each fingerprint
    column in ``others``. Null texts count as empty; ``drop`` names columns that the result leaves out.
    """

    def passed(batch: pa.RecordBatch) -> list[pa.Array]:
        own, texts = _sketch(batch.column(fingerprint)), batch.column(edited).to_pylist()
        changed = sketches(texts)
        starts = [common_start(a or "", b or "") for a, b in zip(batch.column(text).to_pylist(), texts)]
        near = [pa.array(likeness(own, _sketch(batch.column(name)))) for name in others]
        return [_hex(changed), pa.array(likeness(own, changed)), pa.array(starts, pa.int64()), *near]

    fields = ["edited_fingerprint string", "near_edited double", "same_start long", *(f"near_{name} double" for name in others)]
    return with_columns(rows, passed, ", ".join(fields), drop)
