"""SimHash fingerprints and groups against every pair compared."""

import random
import re

import numpy as np
import xxhash
from llm.samples import ODD, sentence

from tickwise.llm import simhash


def plain_code(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    h = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << j for j in range(64) if 2 * sum(x >> j & 1 for x in h) > len(h))


def plain_groups(ids, codes, bits=4):
    group = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, codes):
            least = min(group[j] for j, b in zip(ids, codes) if (a ^ b).bit_count() <= bits)
            changed |= least < group[i]
            group[i] = least
    return group


def test_groups_equal_all_pairs(documents):
    rows = list(enumerate(ODD))
    for k in range(12):  # near copies: the same text with one word changed
        words = sentence("en", 300, k // 4).split()
        words[k * 7] = "changed"
        rows.append((100 - k, " ".join(words)))
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(documents(rows, "component_id node")).collect()}
    ids, codes = [r[0] for r in rows], [plain_code(r[1]) for r in rows]
    groups = plain_groups(ids, codes)
    assert got == {i: (c, groups[i]) for i, c in zip(ids, codes)}


def test_full_buckets_lose_no_link():
    """Cells over the size that is compared pair by pair give the same groups."""
    rng = random.Random(3)
    codes = [0]
    for _ in range(150):  # a chain of close fingerprints and a few strangers
        codes.append(codes[-1] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    codes = list(dict.fromkeys([*codes, *(rng.getrandbits(64) for _ in range(20))]))
    a, b = simhash.close_links(np.zeros(len(codes), np.int64), np.array(codes, np.uint64), 4)
    root = simhash.local_roots(len(codes), a, b)
    assert dict(enumerate(root.tolist())) == plain_groups(list(range(len(codes))), codes)


def test_split_buckets_and_empty_table(documents, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 3)
    rows = [(k, " ".join([*sentence("de", 400, 9).split()[:-1], str(k)])) for k in range(20)]
    found = simhash.near_duplicates(documents([*rows, (None, "no id"), rows[0]])).collect()
    groups = plain_groups([r[0] for r in rows], [plain_code(r[1]) for r in rows])
    assert len(found) == 22
    assert all(r.component_id == groups[r.doc_id] for r in found if r.doc_id is not None)
    assert simhash.near_duplicates(documents([])).count() == 0
