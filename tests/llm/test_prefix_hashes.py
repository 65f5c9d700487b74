"""Prefix hashes against plain string comparison, and fingerprints of odd texts."""

import random

import numpy as np
from samples import ODD, sentence

from tickwise.llm import prefix_hashes as ph


def test_spans_and_extensions_equal_plain_comparison():
    rng = random.Random(1)
    a, b = ("".join(rng.choice("abé\U0001f600") for _ in range(400)) for _ in range(2))
    b = b[:100] + a[50:250] + b[300:]
    x, y = (ph.PrefixHashes(ph.code_points(t)) for t in (a, b))
    places = np.array([(rng.randrange(401), rng.randrange(401)) for _ in range(300)] + [(50, 100), (0, 0), (400, 400)])
    found = ph.longest_common_extension(x, places[:, 0], y, places[:, 1])
    for (i, j), n in zip(places, found):
        assert a[i : i + n] == b[j : j + n] and a[i + n : i + n + 1] != b[j + n : j + n + 1] or i + n == 400 or j + n == 400
        if i + 7 <= 400 and j + 7 <= 400:
            same = x.span(np.array([i]), 7) == y.span(np.array([j]), 7)
            assert bool(same[0]) == (a[i : i + 7] == b[j : j + 7])


def test_likeness_estimates_the_share_of_common_spans():
    texts = [sentence("en", 400, 1), sentence("de", 400, 2), sentence("fr", 400, 3)]
    texts += [texts[0][:1200] + texts[1][1200:]]
    sketches = ph.sketches(texts)
    for i in range(4):
        spans = [{t[k : k + ph.SPAN] for k in range(len(t) - ph.SPAN + 1)} for t in (texts[i], texts[3])]
        true = len(spans[0] & spans[1]) / len(spans[0] | spans[1])
        assert abs(ph.likeness(sketches[i : i + 1], sketches[3:])[0] - true) < 0.15


def test_a_text_has_one_fingerprint_wherever_it_stands(spark, monkeypatch):
    texts = [*ODD, sentence("en", 30, 4), sentence("en", 30, 4), "short"]
    alone = np.concatenate([ph.sketches([t]) for t in texts])
    assert (ph.sketches(texts) == alone).all()
    monkeypatch.setattr(ph, "BLOCK", 100)  # long texts in overlapping blocks
    assert (ph.sketches(texts) == alone).all()
    assert not alone[0].any() and not alone[1].any() and alone[2].any()


def test_columns_of_odd_tables(spark, documents):
    docs = documents([*enumerate(ODD), (None, "no id"), (3, ODD[3])], extra="fingerprint likeness")
    found = ph.fingerprint(docs)
    rows = found.collect()
    assert len(rows) == len(ODD) + 2
    assert {r.likeness for r in rows} == {"own"}
    pairs = spark.createDataFrame([("abcdef", "abcxef"), ("", None), ("same", "same"), (None, "x")], "a string, b string")
    pairs = ph.compare(ph.fingerprint(pairs, "a"), "a", "b", "fingerprint", others=("fingerprint",)).collect()
    assert [r.same_start for r in pairs] == [3, 0, 4, 0]
    assert [r.near_edited for r in pairs] == [0.0, 1.0, 1.0, 0.0]
    assert {r.near_fingerprint for r in pairs} == {1.0}
    assert ph.fingerprint(docs.limit(0)).count() == 0
