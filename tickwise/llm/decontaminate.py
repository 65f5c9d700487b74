"""Benchmark decontamination: find passages that documents share with test items.

Winnowing: every run of ``WINDOW`` words holds ``WINDOW - GRAM + 1`` grams of
``GRAM`` words, and its smallest gram hash is its fingerprint. Equal runs have
equal fingerprints, so comparing fingerprints finds every shared run of
``WINDOW`` words or more. A hit is then extended: the hash of the whole run
must occur among the items' runs, and all its words count as shared.

The items' fingerprints are broadcast in blocks of at most ``BLOCK_BYTES`` of
item text, each compared with all documents as they stream by, so documents
are never shuffled and no bucket of common passages forms.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import Words, byte_set, lists, runs, with_columns
from tickwise.workspace import work_root

WINDOW = 10
GRAM = 5
BLOCK_BYTES = 16 << 20
#: Blocks compared in one pass; each takes about ten times its text in a worker's memory.
BLOCKS_PER_PASS = 4
#: Digits, ASCII letters and everything beyond ASCII.
WORD_BYTES = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
FIELDS = "n_words long, hit_spans array<struct<first_word:long,words:long>>, n_hit long, item_ids array<string>"
_TABLE_BITS = 20


def smallest_grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every run of WINDOW words, and the run's smallest gram hash."""
    at = words.windows(WINDOW)
    if not len(at):
        return at, np.zeros(0, np.uint64)
    grams = words.hashes(np.arange(len(words.first) - GRAM + 1), GRAM)
    least = grams[at].copy()
    for d in range(1, WINDOW - GRAM + 1):
        np.minimum(least, grams[at + d], out=least)
    return at, least


class ItemIndex:
    """Fingerprints and whole-run hashes of one block of test items."""

    def __init__(self, ids: list[str], texts: pa.Array) -> None:
        words = Words(texts, WORD_BYTES)
        at, least = smallest_grams(words)
        first = np.concatenate(([0], np.cumsum(words.counts)))
        short = {int(n): first[:-1][words.counts == n] for n in np.unique(words.counts) if 0 < n < WINDOW}
        self.ids = np.array(ids, object)
        self.fingerprints = np.unique(least)
        self.seen = np.zeros(1 << _TABLE_BITS, bool)
        self.seen[self.fingerprints >> np.uint64(64 - _TABLE_BITS)] = True
        #: For each run length, the distinct run hashes, and the items of each run one after another.
        self.runs = {n: self._by_run(words.hashes(a, n), words.text[a]) for n, a in ({WINDOW: at} | short).items() if len(a)}

    @staticmethod
    def _by_run(run: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pairs = np.unique(np.rec.fromarrays((run, item), names="run,of"))
        found, begin = np.unique(pairs.run, return_index=True)
        return found, np.append(begin, len(pairs)), pairs.of

    @classmethod
    def of(cls, parts: dict) -> ItemIndex:
        """An index from its parts, which travel to workers that don't have this package."""
        index = cls.__new__(cls)
        vars(index).update(parts)
        return index

    def candidates(self, words: Words, n: int) -> np.ndarray:
        """Word indexes at which a run of ``n`` words may equal an item's run."""
        if n < WINDOW:
            return words.windows(n)
        at, least = smallest_grams(words)
        maybe = self.seen[least >> np.uint64(64 - _TABLE_BITS)]
        at, least = at[maybe], least[maybe]
        return at[np.isin(least, self.fingerprints)]


def _compare(batch: pa.RecordBatch, index: ItemIndex, column: str, before: bool) -> list[pa.Array]:
    words = Words(batch.column(column), WORD_BYTES)
    change = np.zeros(len(words.first) + 1, np.int64)
    first_of = np.concatenate(([0], np.cumsum(words.counts)))
    found = []
    for n, (run, begin, item) in index.runs.items():
        at = index.candidates(words, n)
        h = words.hashes(at, n) if len(at) else np.zeros(0, np.uint64)
        k = np.minimum(np.searchsorted(run, h), len(run) - 1)
        at, k = at[run[k] == h], k[run[k] == h]
        np.add.at(change, at, 1)
        np.add.at(change, at + n, -1)
        once = np.unique(words.text[at] * len(run) + k)
        text, k = once // len(run), once % len(run)
        size = begin[k + 1] - begin[k]
        step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        found.append(np.repeat(text, size) * len(index.ids) + item[np.repeat(begin[k], size) + step])
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    text, ids = pairs // max(1, len(index.ids)), index.ids[pairs % max(1, len(index.ids))]
    if before:  # what earlier blocks of items have hit
        old = batch.column("hit_spans")
        spans = old.flatten()
        at = np.repeat(first_of[:-1], old.value_lengths().to_numpy()) + spans.field("first_word").to_numpy()
        np.add.at(change, at, 1)
        np.add.at(change, at + spans.field("words").to_numpy(), -1)
        old = batch.column("item_ids")
        text = np.concatenate((np.repeat(np.arange(len(old)), old.value_lengths().to_numpy()), text))
        ids = np.concatenate((old.flatten().to_numpy(zero_copy_only=False), ids))
        order = np.argsort(text, kind="stable")
        text, ids = text[order], ids[order]
    hit = np.cumsum(change[:-1]) > 0
    # a run of hit words ends where its text ends
    a, b = runs(np.insert(hit, first_of[1:-1], False))
    owner = np.searchsorted(first_of[1:-1] + np.arange(len(first_of) - 2), a, side="right") if len(first_of) > 2 else np.zeros(len(a), np.int64)
    a, b = a - owner - first_of[owner], b - owner - first_of[owner]
    spans = pa.StructArray.from_arrays([pa.array(a, pa.int64()), pa.array(b - a, pa.int64())], names=["first_word", "words"])
    n_hit = np.bincount(owner, b - a, words.n_texts).astype(np.int64)
    return [
        pa.array(words.counts, pa.int64()),
        lists(spans, np.bincount(owner, minlength=words.n_texts)),
        pa.array(n_hit),
        lists(pa.array(ids, pa.string()), np.bincount(text, minlength=words.n_texts)),
    ]


def find_shared_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``docs`` with the passages each shares with any of ``items``.

    Adds ``n_words``, ``hit_spans`` (runs of shared words, by word number),
    ``n_hit`` (words in them) and ``item_ids`` (the items matched, as
    strings); columns of those names are replaced. An item of fewer than
    WINDOW words must occur whole. Null and empty texts have no words and
    match nothing; repeated documents and items each count for themselves; an
    item without an id is matched like any other and listed as null;
    with no items nothing is hit.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    items = items.withColumn("block", F.pmod(F.xxhash64("text", "id"), F.lit(blocks)))
    for k in range(blocks):
        table = items.filter(F.col("block") == k).toArrow().combine_chunks()
        texts = table.column("text").combine_chunks() if table.num_rows else pa.array([], pa.string())
        held = spark.sparkContext.broadcast(vars(ItemIndex(table.column("id").to_pylist(), texts)))
        if k and k % BLOCKS_PER_PASS == 0:
            work_root(spark)
            docs = docs.checkpoint()
        docs = _pass(docs, held, text, k > 0)
    return docs


def _pass(docs: DataFrame, held, column: str, before: bool) -> DataFrame:
    if before:
        docs = docs.withColumnsRenamed({"hit_spans": "_spans", "item_ids": "_items"})
        renamed = {"hit_spans": "_spans", "item_ids": "_items"}

        def passed(batch):
            names = {v: k for k, v in renamed.items()}
            return _compare(batch.rename_columns([names.get(n, n) for n in batch.schema.names]), ItemIndex.of(held.value), column, True)

        return with_columns(docs, passed, FIELDS, drop=("_spans", "_items"))
    return with_columns(docs, lambda batch: _compare(batch, ItemIndex.of(held.value), column, False), FIELDS)
