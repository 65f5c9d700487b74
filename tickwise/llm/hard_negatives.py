"""Mine hard negatives: rows of other labels that score nearly as high with an anchor as its positives do.

Anchors are compared with all rows, in blocks of anchors that are broadcast one after the other. A block's anchors
form a spanning tree of short edges. If a row's score at an anchor's parent lies between two bounds, its score at
the anchor lies between them too, each moved by the length of the edge times the row's norm (Cauchy-Schwarz).
Only rows whose bounds reach the window of scores in question are scored again.

A first pass over a sixteenth of the rows yields lower bounds of the last place in every list, so that the tasks of the full pass
send little more than the rows that end up in the lists, however many tasks there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.workspace import new_run_dir

#: Anchors in a block: a few megabytes, whatever the number of rows.
ANCHORS = 4096
ROWS = 2048
SAMPLE = 16
FOUND = "anchor long, slot int, id long, score long"
NOTHING = -(1 << 62)


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Each vector's parent and the edge to it in the minimum spanning tree, and an order to visit them.

    Parents come before their children, and a parent's largest subtree comes last, so that few vectors are waiting for a child at once.
    """
    n = len(vectors)
    squares = (vectors**2).sum(axis=1)
    parent, nearest, joined = np.zeros(n, np.int64), np.full(n, np.inf), np.zeros(n, bool)
    added, at = [], 0
    for _ in range(n):
        joined[at] = True
        added.append(at)
        distance = squares + squares[at] - 2 * (vectors @ vectors[at])
        closer = ~joined & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], at
        at = int(np.where(joined, np.inf, nearest).argmin())
    size = np.ones(n, np.int64)
    children: list[list[int]] = [[] for _ in range(n)]
    for node in reversed(added[1:]):
        size[parent[node]] += size[node]
        children[parent[node]].append(node)
    order, stack = [], [0] if n else []
    while stack:
        node = stack.pop()
        order.append(node)
        stack += sorted(children[node], key=lambda c: -size[c])
    edge = np.sqrt(((vectors - vectors[parent]) ** 2).sum(axis=1))
    return parent, edge, order


def best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores; equal ones by id."""
    if len(scores) > 4 * most:
        least = np.partition(scores, len(scores) - most)[len(scores) - most]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))[:most]]
    return np.lexsort((ids, -scores))[:most]


def search(rows: DataFrame, block: dict, same: bool, most: int) -> DataFrame:
    """The ``most`` best rows of each anchor and window in ``block``, as found by each task (``FOUND``).

    ``rows`` has ``id``, ``label`` and ``vector``, an array of whole numbers. With ``same``, rows must have the anchor's
    label and another id, else another label. ``low`` and ``high`` (anchors x windows) limit the scores.
    """
    shared = rows.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        anchors, windows = held["vectors"], range(held["low"].shape[1])
        low, high, last = held["low"].copy(), held["high"], held["high"].max(axis=1)
        waiting = np.bincount(held["parent"][held["order"][1:]], minlength=len(anchors))
        norm = np.sqrt((anchors**2).sum(axis=1)).max(initial=0)
        lists = [[(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows] for _ in anchors]
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
                x = part.column("vector").flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
                size = np.sqrt((x**2).sum(axis=1))
                exact = np.float32 if size.max() * norm < 1 << 24 else np.float64  # sums of whole numbers stay exact
                x, turned, left, bounds = x.astype(exact), anchors.astype(exact), waiting.copy(), {}
                for a in held["order"]:
                    wanted = (labels == held["labels"][a]) & (ids != held["ids"][a]) if same else labels != held["labels"][a]
                    if a == held["order"][0]:
                        under = over = (x @ turned[a]).astype(np.float64)
                        under, over, near = under.copy(), over.copy(), np.flatnonzero(wanted)
                    else:
                        p = held["parent"][a]
                        reach = held["edge"][a] * size * (1 + 1e-9) + 1e-3  # room for rounding
                        under, over = bounds[p][0] - reach, bounds[p][1] + reach
                        left[p] -= 1
                        if not left[p]:
                            del bounds[p]
                        near = np.flatnonzero(wanted & (over >= low[a].min()) & (under <= last[a]))
                        many = len(near) > len(ids) // 4
                        scores = x @ turned[a] if many else x[near] @ turned[a]
                        if many:
                            under, over = scores.astype(np.float64), scores.astype(np.float64)
                        else:
                            under[near] = over[near] = scores
                    if left[a]:
                        bounds[a] = under, over
                    scores = under[near].astype(np.int64)
                    for w in windows:
                        inside = np.flatnonzero((scores >= low[a, w]) & (scores <= high[a, w]))
                        if len(inside):
                            s, i = lists[a][w]
                            s, i = np.concatenate((s, scores[inside])), np.concatenate((i, ids[near[inside]]))
                            top = best(s, i, most)
                            lists[a][w] = s[top], i[top]
                            if len(top) == most:
                                low[a, w] = max(low[a, w], s[top[-1]])
        for a, own in enumerate(lists):
            slots = np.repeat(np.arange(len(own), dtype=np.int32), [len(s) for s, _ in own])
            if len(slots):
                columns = [np.full(len(slots), held["ids"][a]), slots, np.concatenate([i for _, i in own]), np.concatenate([s for s, _ in own])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "slot", "id", "score"])

    return rows.select("id", "label", "vector").mapInArrow(run, FOUND)


def merged(found: DataFrame, most: int) -> DataFrame:
    """One row per anchor and window with its best rows as ``found``: structs of ``score``, negated, and ``id``."""
    ranked = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("score"), "id"))), 1, most)
    return found.groupBy("anchor", "slot").agg(ranked.alias("found"))


def top(rows: DataFrame, block: dict, same: bool, most: int) -> DataFrame:
    """The ``most`` best rows of each anchor and window over all tasks."""
    sample = merged(search(rows.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLE)) == 0), block, same, most), most)
    place, low = {a: i for i, a in enumerate(block["ids"].tolist())}, block["low"].copy()
    for r in sample.where(F.size("found") == most).select("anchor", "slot", F.col("found")[most - 1]["score"]).toLocalIterator():
        low[place[r[0]], r[1]] = max(low[place[r[0]], r[1]], -r[2])
    return merged(search(rows, block | {"low": low}, same, most), most)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90)
) -> DataFrame:
    """For each anchor and each of its ``positives``, the best-scoring ``negatives`` within the percentages ``share`` of its score.

    ``rows`` has ``id``, ``label`` and ``vector``, an array of whole numbers of one length; ``anchors`` are some of them, with
    inner products below 2**53. Scores are inner products; equal ones are ordered by id. Positives are rows of the
    anchor's label with another id. Returns ``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)``. Rows with a null id, label, vector or component take no part. Rows that repeat an id each count
    as candidates, and as one anchor.
    """
    spark = rows.sparkSession
    whole = F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(~F.exists("vector", lambda x: x.isNull()), F.lit(False))
    rows, anchors = rows.where(whole), anchors.where(whole).select("id", "label", "vector")
    folder, blocks = new_run_dir(spark, "hard-negatives"), -(-2 * anchors.count() // ANCHORS)
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], result).write.parquet(f"{folder}/block=-1")
    for number in range(blocks):
        # about half of ANCHORS rows
        held = {r.id: r for r in anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toLocalIterator()}
        if not held:
            continue
        own = [held[i] for i in sorted(held)]
        block = {"ids": np.array([r.id for r in own]), "labels": np.array([r.label for r in own]), "vectors": np.array([r.vector for r in own], float)}
        block["parent"], block["edge"], block["order"] = spanning_tree(block["vectors"])
        block |= {"low": np.full((len(own), 1), NOTHING), "high": np.full((len(own), 1), -NOTHING)}
        near = {r.anchor: r.found for r in top(rows, block, True, positives).toLocalIterator()}
        scores = np.full((len(own), positives), -1)  # no window fits a negative score
        for i, r in enumerate(own):
            found = [-p.score for p in near.get(r.id, [])]
            scores[i, : len(found)] = found
        block |= {"low": np.where(scores >= 0, -(-share[0] * scores // 100), 1), "high": np.where(scores >= 0, share[1] * scores // 100, 0)}
        pairs = [(a, s, p.id, -p.score) for a, found in near.items() for s, p in enumerate(found)]
        pairs = spark.createDataFrame(pairs, "anchor long, slot int, positive_id long, positive_score long")
        found = top(rows, block, False, negatives).join(pairs, ["anchor", "slot"])
        found.select("anchor", "positive_id", "positive_score", F.posexplode("found")).select(
            F.col("anchor").alias("anchor_id"), "positive_id", (F.col("pos") + 1).alias("rank"), F.col("col.id").alias("negative_id"),
            "positive_score", (-F.col("col.score")).alias("negative_score"),
        ).write.parquet(f"{folder}/block={number}")
    return spark.read.schema(result).parquet(folder).drop("block")
