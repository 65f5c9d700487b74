"""Near-duplicate vectors against the cosines of all pairs."""

import numpy as np
import pytest

from tickwise.llm import rotation_codes

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


@pytest.mark.parametrize("chunk", [2000, 10])
def test_links_and_groups(spark, monkeypatch, chunk):
    monkeypatch.setattr(rotation_codes, "CHUNK", chunk)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 32))
    rows = [(i, (centres[i % 12] + 0.05 * rng.normal(size=32)).astype(np.float32).tolist(), i % 2, "own") for i in range(120)]
    rows += [(200 + i, rows[0][1], 0, "own") for i in range(3)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 32, [nan] * 32, [inf, *[1.0] * 31], [None, *[1.0] * 31], [1.0], [2.0]]
    rows += [(300 + i, v, 1, None) for i, v in enumerate(odd)] + [(400, rows[0][1], None, None)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in rotation_codes.near_duplicates(spark.createDataFrame(rows, SCHEMA), 0.93).collect()}
    want = {i: (0, i) for i, *_ in rows}
    good = [(i, np.array(v, float), k) for i, v, k, _ in rows if i < 300]
    unit = np.array([v / np.linalg.norm(v) for _, v, _ in good])
    same = (unit @ unit.T >= 0.93) & (np.array([k for *_, k in good])[:, None] == np.array([k for *_, k in good]))
    for k, (i, *_) in enumerate(good):  # groups here are cliques
        want[i] = (int(same[k].sum()) - 1, min(good[j][0] for j in np.flatnonzero(same[k])))
    want[306], want[307] = (1, 306), (1, 306)
    assert got == want


def test_estimates_are_unbiased():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y = x + 0.1 * rng.normal(size=x.shape)
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    turn = rotation_codes.rotation(64, 128)
    code = np.sign(x @ turn.T)
    estimate = np.einsum("ij,ij->i", code, y @ turn.T) / np.abs(x @ turn.T).sum(1)
    assert abs((estimate - np.einsum("ij,ij->i", x, y)).mean()) < 0.01


def test_pairs_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(3)
    x = np.linalg.qr(rng.normal(size=(1500, 64, 2)))[0]  # two directions at right angles for each pair
    y = 0.931 * x[:, :, 0] + (1 - 0.931**2) ** 0.5 * x[:, :, 1]
    rows = [(i, v.tolist(), 0, None) for i, v in enumerate(np.concatenate((x[:, :, 0], y)))]
    found = rotation_codes.near_duplicates(spark.createDataFrame(rows, SCHEMA), 0.93)
    assert found.where("n_links > 0").count() >= 0.98 * len(rows)


def test_empty_table(spark):
    assert rotation_codes.near_duplicates(spark.createDataFrame([], SCHEMA), 0.93).count() == 0
