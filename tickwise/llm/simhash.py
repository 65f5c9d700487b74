"""SimHash near-duplicates: fingerprints that differ in few bits.

Pigeonhole blocks: with ``bits`` differing bits spread over ``bits + 2``
blocks of the fingerprint, at least two blocks are equal. Fingerprints are
joined on every pair of blocks, and their Hamming distance is then verified.
Documents with equal fingerprints take part once.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.buckets import compare_cells, into_cells, local_roots
from tickwise.llm.components import connected_components
from tickwise.llm.text import with_columns
from tickwise.workspace import work_root

SEED = 42
#: Fingerprints compared with each other in one task, at most about twice as many.
CHUNK = 20_000
#: Buckets up to this size are compared pair by pair, larger ones by spreading from member to member.
PAIRWISE = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """Bit j is set if over half the shingles' hashes have it; 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-shingle]] if len(words) >= shingle else [0]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[shingle - 1 :] or ends[-1:])), np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` of every row."""

    def passed(batch: pa.RecordBatch) -> list[pa.Array]:
        codes = [fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
        return [pa.array(np.array(codes, np.uint64).view(np.int64))]

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return with_columns(docs, passed, "fingerprint long", drop=("text",))


def close_links(cell: np.ndarray, code: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all members of a cell at ``bits`` or fewer differing bits; cells are in order."""
    begin = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    size = np.diff(np.append(begin, len(cell)))
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    i = np.flatnonzero(np.repeat(size <= PAIRWISE, size))
    for d in range(1, PAIRWISE):
        i = i[i + d < len(cell)]
        i = i[cell[i] == cell[i + d]]
        if not len(i):
            break
        near = i[np.bitwise_count(code[i] ^ code[i + d]) <= bits]
        a.append(near)
        b.append(near + d)
    for start, n in zip(begin[size > PAIRWISE], size[size > PAIRWISE]):
        rest = np.arange(start, start + n)
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                x = reached.pop()
                near = np.bitwise_count(code[rest] ^ code[x]) <= bits
                a.append(np.full(near.sum(), x))
                b.append(rest[near])
                reached.extend(rest[near])
                rest = rest[~near]
    return np.concatenate(a), np.concatenate(b)


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, bits: int = 4
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (as a long) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints at ``bits`` or fewer differing bits. Null, empty and blank
    texts have fingerprint 0 and link like any other; repeated rows are
    returned as often as they occur; a row without id gets the component of
    the documents it resembles, if any.
    """
    work_root(docs.sparkSession)
    marked = fingerprints(docs, doc_id, text, shingle).checkpoint()
    codes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()

    width = [64 // (bits + 2) + (k < 64 % (bits + 2)) for k in range(bits + 2)]
    blocks = [((1 << w) - 1) << sum(width[:k]) for k, w in enumerate(width)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    keys = [
        F.struct(F.lit(k).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("bits"))
        for k, m in enumerate(masks)
    ]
    members = codes.filter("node is not null").select("node", "fingerprint", F.explode(F.array(*keys)).alias("key"))
    members = members.select("node", "fingerprint", "key.table", "key.bits")

    def compare(table: pa.Table) -> pa.RecordBatch:
        node = table.column("node").to_numpy()
        code = table.column("fingerprint").to_numpy().view(np.uint64)
        root = local_roots(len(node), *close_links(table.column("cell").to_numpy(), code, bits))
        linked = root != np.arange(len(node))
        pairs = np.unique(np.stack((node[linked], node[root[linked]])), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    cells = into_cells(members, ["table", "bits"], "fingerprint", CHUNK).select("cell", "node", "fingerprint")
    found = connected_components(compare_cells(cells, compare, "a long, b long"))
    component = F.coalesce("component", "node").alias("component_id")
    groups = codes.join(found, "node", "left").select("fingerprint", component)
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
