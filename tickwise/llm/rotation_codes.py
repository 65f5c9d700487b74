"""Near-duplicate vectors by binary codes of a random rotation.

A vector's code is the signs of its randomly rotated coordinates; with it
goes a correction factor, the code's inner product with the vector itself.
Code times another vector, divided by that factor, estimates the two vectors'
cosine without bias and with a known error. Parts of the code serve as bucket
keys. Within a bucket, only pairs whose estimate could reach the threshold,
within its confidence bound, are computed exactly, in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.buckets import compare_cells, into_cells, local_roots
from tickwise.llm.components import connected_components
from tickwise.llm.text import lists, with_columns, worker_state
from tickwise.workspace import work_root

SEED = 42
#: Chance of finding a pair that is just at the threshold; closer pairs are found more often.
RECALL = 0.99
#: Width of the confidence bound in standard errors of the estimate.
ERRORS = 4.0
CHUNK = 2_000
BUCKET_ROWS = 32


def plan(vectors: int, threshold: float) -> tuple[int, int]:
    """Bits of a bucket key, and how many keys make up for their misses.

    Keys grow with the table, so that buckets of unrelated vectors stay small.
    """
    bits = min(max(8, math.ceil(math.log2(max(vectors, 1) / BUCKET_ROWS))), 30)
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - RECALL) / math.log(1 - same))


def rotation(size: int, length: int) -> np.ndarray:
    """``length`` rows of random rotations of ``size`` dimensions, one below the other."""

    def make() -> np.ndarray:
        rng = np.random.default_rng(SEED)
        return np.concatenate([np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(-(-length // size))])[:length]

    return worker_state(f"rotation {size} {length}", make)


def usable(vector: str) -> Column:
    """True for a vector of finite numbers that aren't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def unit_rows(vectors: pa.Array, size: int) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_duplicates(
    vectors: DataFrame, threshold: float, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row.

    Vectors link when their labels and lengths are equal and their cosine is
    at least ``threshold``; ``n_links`` counts the others linked directly,
    ``component_id`` is the smallest id reachable. Vectors that are null,
    empty, zero or not finite, and rows with a null label, link with nothing.
    Equal vectors take part once, and count as often as they occur.

    Links are found with a chance of about ``RECALL`` at the threshold, rising
    with the cosine. A missed one lacks in ``n_links``, and parts a component
    that nothing else joins.
    """
    work_root(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    good = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable("vector")
    distinct = rows.filter(good).groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    distinct = distinct.withColumn("size", F.size("vector")).checkpoint()
    bits, tables = plan(distinct.count(), threshold)

    def coded(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes = batch.column("size").to_numpy()
        code = np.zeros((len(sizes), tables * bits), bool)
        factor = np.zeros(len(sizes))
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            y = unit_rows(batch.column("vector").take(pa.array(at)), size) @ rotation(size, tables * bits).T
            code[at] = y > 0
            factor[at] = np.abs(y).sum(1)
        keys = code.reshape(-1, tables, bits) @ (1 << np.arange(bits))
        return [lists(pa.array(keys.ravel().astype(np.int32)), np.full(len(sizes), tables)), pa.array(factor)]

    members = with_columns(distinct, coded, "keys array<int>, factor double")
    members = members.select("*", F.posexplode("keys").alias("table", "key"))
    cells = into_cells(members, ["label", "size", "table", "key"], "node", CHUNK)

    def compare(table: pa.Table) -> pa.RecordBatch:
        cell = table.column("cell").to_numpy()
        begin = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
        held = table.combine_chunks()
        out = [_links(held.slice(a, b - a), threshold, bits) for a, b in zip(begin, np.append(begin[1:], len(cell)))]
        node, links, root = (np.concatenate(c) for c in zip(*out))
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(links), pa.array(root)], names=["node", "links", "root"])

    found = compare_cells(cells, compare, "node long, links long, root long")
    found = found.groupBy("node", "root").agg(F.sum("links").alias("links")).checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    distinct = distinct.join(links, "node", "left").join(groups, "node", "left").select(
        "label",
        "vector",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    linked = rows.filter(good).join(distinct, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter(~good).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone)


def _links(cell: pa.Table, threshold: float, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each linked member of a cell: its node, how many vectors it links to here, and a node that it reaches."""
    n, size = len(cell), cell.column("size")[0].as_py()
    x = unit_rows(cell.column("vector").combine_chunks(), size)
    keys = cell.column("keys").combine_chunks().flatten().to_numpy().reshape(n, -1)
    length = keys.shape[1] * bits
    sign = ((keys[:, :, None] >> np.arange(bits)) & 1).reshape(n, length) * 2.0 - 1
    factor = cell.column("factor").to_numpy()
    turned = (sign / factor[:, None]) @ rotation(size, length)
    share = factor / length**0.5 / (length / size) ** 0.5  # the code's cosine with its own vector
    error = ERRORS * np.sqrt(np.maximum(1 / share**2 - 1, 0) / max(min(length, size) - 1, 1))
    part, mixed = cell.column("part").to_numpy(), cell.column("mixed")[0].as_py()
    table = cell.column("table")[0].as_py()
    copies = cell.column("copies").to_numpy()
    count, a_all, b_all = np.zeros(n, np.int64), [], []
    for i in range(0, n, 256):
        maybe = turned[i : i + 256] @ x.T + error[i : i + 256, None] >= threshold
        a, b = np.nonzero(np.triu(maybe, i + 1))
        a += i
        if mixed:
            a, b = a[part[a] != part[b]], b[part[a] != part[b]]
        near = np.einsum("ij,ij->i", x[a], x[b]) >= threshold
        a, b = a[near], b[near]
        # a pair counts in the first of the tables that bring it together
        first = (keys[a, :table] != keys[b, :table]).all(1)
        a, b = a[first], b[first]
        count += np.bincount(a, copies[b], n).astype(np.int64) + np.bincount(b, copies[a], n).astype(np.int64)
        a_all.append(a)
        b_all.append(b)
    root = local_roots(n, np.concatenate(a_all), np.concatenate(b_all))
    node = cell.column("node").to_numpy()
    linked = count > 0
    return node[linked], count[linked], node[root[linked]]
