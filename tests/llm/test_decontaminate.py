"""Shared passages against a plain search for every window."""

import re

import pytest
from llm.samples import ODD, sentence

from tickwise.llm import decontaminate

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(docs, items):
    windows = {}
    for key, text in items:
        words = WORD.findall((text or "").encode().lower())
        n = min(len(words), 10)
        for k in range(len(words) - n + 1 if n else 0):
            windows.setdefault((n, tuple(words[k : k + n])), set()).add(str(key))
    out = []
    for key, text in docs:
        words, hit, found = WORD.findall((text or "").encode().lower()), set(), set()
        for n in {n for n, _ in windows}:
            for k in range(len(words) - n + 1):
                if same := windows.get((n, tuple(words[k : k + n]))):
                    hit |= set(range(k, k + n))
                    found |= same
        out.append((key, len(words), len(hit), sorted(found)))
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_hits_equal_a_plain_search(spark, documents, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    passage = sentence("en", 25, 1)
    items = [(1, passage), (2, passage), (3, sentence("fr", 12, 2)), (4, "river dogs"), (5, None), (6, ""), (7, sentence("de", 10, 3))]
    docs = [(i, t) for i, t in enumerate(ODD)]
    docs += [(20, f"Before. {passage.upper()}! After"), (21, " ".join(passage.split()[3:13])), (22, " ".join(passage.split()[3:12]))]
    docs += [(23, sentence("de", 10, 3)), (23, sentence("de", 10, 3)), (24, "River, dogs"), (25, passage + " " + passage)]
    table = documents(docs, extra="n_hit item_ids")
    found = decontaminate.find_shared_passages(table, spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((r.doc_id, r.n_words, r.n_hit, sorted(r.item_ids)) for r in found.collect())
    assert got == plain(docs, items)
    assert all(sum(s.words for s in r.hit_spans) == r.n_hit for r in found.collect())


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_shared_passages(documents([(1, "a b")]), items).first().n_hit == 0
    assert decontaminate.find_shared_passages(documents([]), items).count() == 0


def test_items_without_an_id_are_matched(spark, documents):
    text = sentence("en", 15, 8)
    items = spark.createDataFrame([(None, text), (None, sentence("de", 15, 8))], "item_id long, text string")
    found = decontaminate.find_shared_passages(documents([(1, text)]), items).first()
    assert found.n_hit == 15 and found.item_ids == [None]
