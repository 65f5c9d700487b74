"""Compare the members of hash buckets, however full a bucket gets.

A bucket over ``chunk`` members is dealt into cells, one for each pair of its
chunks. Any two members meet in a cell, no cell holds more than about two
chunks, and so one huge group of near copies spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def into_cells(members: DataFrame, keys: list[str], spread: str, chunk: int) -> DataFrame:
    """``members`` of buckets with company, once for each ``cell`` they belong to.

    Adds ``cell``, ``part`` (the member's chunk) and ``mixed`` (true if the
    cell pairs two different chunks; pairs within a chunk then meet elsewhere).
    """
    sizes = members.groupBy(*keys).agg(F.ceil(F.count("*") / chunk).cast("int").alias("parts"), F.count("*").alias("in_bucket"))
    sizes = sizes.filter("in_bucket > 1").drop("in_bucket")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (
        members.join(sizes, keys)
        .withColumn("part", F.pmod(F.xxhash64(spread), F.col("parts")).cast("int"))
        .withColumn("other", other)
        .withColumn("cell", F.xxhash64(*keys, F.least("part", "other"), F.greatest("part", "other")))
        .withColumn("mixed", F.col("part") != F.col("other"))
        .drop("parts", "other")
    )


def compare_cells(cells: DataFrame, compare: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``compare`` returns for tables that hold whole cells, each cell's rows together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            yield compare(table)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, schema)


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        cell = batch.column("cell").to_numpy()
        cut = int(np.searchsorted(cell, cell[-1]))
        if held and (cut or held[0].column("cell")[0].as_py() != cell[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` members, the smallest member that the links ``a``-``b`` lead to."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (up := root[root]).tobytes() != root.tobytes():
            root = up
    return root
