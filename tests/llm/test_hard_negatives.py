"""Hard negatives against a plain search."""

import random

import numpy as np
import pytest

from tickwise.llm import hard_negatives as hn

SCHEMA = "id long, label int, vector array<long>"


def plain(rows, anchors, positives=5, negatives=10):
    found = set()
    for a in anchors:
        scored = sorted((-sum(x * y for x, y in zip(a[2], r[2])), r[0], r[1]) for r in rows)
        for p, pid, _ in [s for s in scored if s[2] == a[1] and s[1] != a[0]][:positives]:
            near = [s for s in scored if s[2] != a[1] and 30 * -p <= 100 * -s[0] <= 90 * -p]
            found |= {(a[0], pid, i + 1, n[1], -p, -n[0]) for i, n in enumerate(near[:negatives])}
    return found


@pytest.mark.parametrize("block", [16, 4096], ids=["many blocks", "one block"])
def test_negatives_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "ANCHORS", block)
    monkeypatch.setattr(hn, "ROWS", 50)
    rng = random.Random(5)
    centres = [[rng.randint(-90, 90) for _ in range(6)] for _ in range(8)]
    rows = [(i, rng.randrange(3), [c + rng.randint(-9, 9) for c in rng.choice(centres)]) for i in range(600)]
    rows += [(600 + i, i % 3, rows[0][2]) for i in range(40)]  # ties
    rows += [(700, 1, [0] * 6), (701, 7, rows[1][2])]  # no score above 0; a label without another row
    table = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in hn.hard_negatives(table, table.where("id % 20 = 0 or id = 701")).collect()]
    want = plain(rows, [r for r in rows if r[0] % 20 == 0 or r[0] == 701])
    assert len(found) == len(set(found)) > 500
    assert set(found) == want


def test_odd_rows(spark):
    rows = [(1, 1, [1, 2]), (2, 1, [2, 3]), (3, 2, [1, 1]), (None, 2, [1, 1]), (4, None, [1, 1]), (5, 2, None), (6, 2, [None, 1]), (1, 1, [1, 2])]
    table = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in hn.hard_negatives(table, table.where("id = 1")).collect()] == [(1, 2, 1, 3, 8, 3)]
    assert hn.hard_negatives(table.limit(0), table.limit(0)).count() == 0
    assert hn.hard_negatives(table, table.limit(0)).count() == 0


def test_spanning_tree_visits_parents_first():
    x = np.random.default_rng(1).normal(size=(60, 4))
    parent, edge, order = hn.spanning_tree(x)
    place = {v: i for i, v in enumerate(order)}
    assert sorted(order) == list(range(60)) and all(place[parent[v]] < place[v] for v in order[1:])
    assert np.allclose(edge, np.linalg.norm(x - x[parent], axis=1))
