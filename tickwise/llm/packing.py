"""Pack tokenised documents into training windows with little padding.

Each partition keeps a fixed number of open windows. A piece goes where it
leaves the least room; when it fits nowhere, the fullest window is emitted,
topped up with a cut of the piece if it would waste more than ``MOST_GAP``
tokens. Windows still open at the end of a partition are merged with those of
other partitions, by their lengths alone; token ids are never moved for it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import slices
from tickwise.llm.tokens import word_ids
from tickwise.workspace import new_run_dir

WINDOW = 4096
OPEN_WINDOWS = 64
MOST_GAP = 32
#: Tokens of leftover windows that one task merges.
MERGED_TOKENS = 4096 * 20_000
PIECES = "doc_id {id}, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, piece_id long"


class Packer:
    """Windows being filled with pieces, which are tuples whose last field is their length."""

    def __init__(self, window: int, most_open: int, most_gap: int) -> None:
        self.window, self.most_open, self.most_gap = window, most_open, most_gap
        self.free: list[tuple[int, int]] = []  # room left and window, in order
        self.held: dict[int, list[tuple[int, int, int]]] = {}  # window: (piece, start in it, length)
        self.opened = 0

    def _put(self, slot: int, room: int, piece: int, start: int, length: int) -> list | None:
        self.held[slot].append((piece, start, length))
        if room == length:
            return self.held.pop(slot)
        insort(self.free, (room - length, slot))
        return None

    def add(self, piece: int, length: int) -> Iterator[list[tuple[int, int, int]]]:
        """Place a piece, cut where it must be; yields the windows that are done."""
        start = 0
        while start < length:
            rest = min(length - start, self.window)
            k = bisect_left(self.free, (rest, -1))
            if k == len(self.free) and len(self.free) >= self.most_open:
                room, slot = self.free.pop(0)  # the fullest
                if room > self.most_gap:
                    yield self._put(slot, room, piece, start, room)
                    start += room
                else:
                    yield self.held.pop(slot)
                continue
            if k == len(self.free):
                room, slot = self.window, self.opened
                self.held[slot] = []
                self.opened += 1
            else:
                room, slot = self.free.pop(k)
            if done := self._put(slot, room, piece, start, rest):
                yield done
            start += rest


def _pack(docs: DataFrame, tokenizer: str, end: int, window: int) -> DataFrame:
    """Pieces in finished windows, and with a null ``sequence_id`` those in windows left open."""
    schema = PIECES.format(id=docs.schema["doc_id"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, part = Packer(window, OPEN_WINDOWS, MOST_GAP), TaskContext.get().partitionId() << 33
        encoder = word_ids(tokenizer)
        open_docs: dict[int, tuple] = {}  # number: id, ids, tokens not yet emitted
        number = windows = pieces = 0

        def rows(done: list, sequence: int | None) -> Iterator[tuple]:
            nonlocal pieces
            offset = 0
            for doc, start, length in done:
                key, ids, left = open_docs[doc]
                yield key, start, length, len(ids), ids[start : start + length].tobytes(), sequence, offset, part + pieces
                open_docs[doc] = (key, ids, left - length)
                if left == length:
                    del open_docs[doc]
                offset += length
                pieces += 1

        for batch in slices(batches):
            kind = batch.column("doc_id").type
            ids, total = encoder.encode(batch.column("text"), end)
            out = []
            for key, own in zip(batch.column("doc_id").to_pylist(), np.split(ids.astype("<u4"), np.cumsum(total)[:-1])):
                open_docs[number] = (key, own, len(own)) if len(own) > window else (key, own.copy(), len(own))
                for done in packer.add(number, len(own)):
                    out += rows(done, part + windows)
                    windows += 1
                number += 1
            yield _batch(out, schema_names, kind)
        left = [r for done in packer.held.values() for r in rows(done, None)]
        if left:
            yield _batch(left, schema_names, kind)

    schema_names = [f.split(" ")[0] for f in schema.split(", ")]
    return docs.mapInArrow(run, schema)


def _batch(rows: list[tuple], names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _merge(left: DataFrame, window: int) -> DataFrame:
    """Where the pieces of leftover windows go: rows of ``piece_id``, ``cut``, ``size``, ``sequence_id``, ``offset``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = (TaskContext.get().partitionId() << 33) + (1 << 32)
        packer, done = Packer(window, OPEN_WINDOWS, MOST_GAP), []
        for batch in batches:
            for piece, length in zip(batch.column("piece_id").to_pylist(), batch.column("length").to_pylist()):
                done += packer.add(piece, length)
        # the last windows are filled up from one another
        last = Packer(window, 1, 0)
        tail = {n: p for n, p in enumerate(p for held in packer.held.values() for p in held)}
        for n, (_, _, length) in tail.items():
            for held in last.add(n, length):
                done.append([(tail[k][0], tail[k][1] + start, size) for k, start, size in held])
        done += [[(tail[k][0], tail[k][1] + start, size) for k, start, size in held] for held in last.held.values()]
        rows = []
        for n, held in enumerate(done):
            offset = 0
            for piece, start, size in held:
                rows.append((piece, start, size, part + n, offset))
                offset += size
        columns = list(zip(*rows)) or [()] * 5
        names = ["piece_id", "cut", "size", "sequence_id", "offset"]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    tokens = left.agg(F.sum("length")).first()[0] or 0
    left = left.repartition(-(-tokens // MERGED_TOKENS) or 1, "piece_id").sortWithinPartitions(F.desc("length"), "piece_id")
    return left.mapInArrow(run, "piece_id long, cut long, size long, sequence_id long, offset long")


def pack(
    docs: DataFrame, tokenizer: str, end: int, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pieces of ``docs`` packed into sequences of at most ``window`` tokens.

    ``tokenizer``: a tokenizers file that every executor can read; ``end``:
    the id that follows each document. Returns ``doc_id``, ``start`` (the
    document's ids before the piece), ``length``, ``doc_tokens``, ``ids``
    (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` in it.
    Every id lies in one piece. A null or empty text is the end id alone;
    repeated rows are packed as often as they occur; other columns are left
    out.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "packing")
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    _pack(docs, tokenizer, end, window).write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)
    left = pieces.filter("sequence_id is null").drop("sequence_id", "offset")
    moved = left.join(_merge(left.select("piece_id", "length"), window), "piece_id").select(
        "doc_id",
        (F.col("start") + F.col("cut")).alias("start"),
        F.col("size").alias("length"),
        "doc_tokens",
        F.expr("substring(ids, cast(4 * cut + 1 as int), cast(4 * size as int))").alias("ids"),
        "sequence_id",
        "offset",
    )
    return pieces.filter("sequence_id is not null").drop("piece_id").unionByName(moved)
