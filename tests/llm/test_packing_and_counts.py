"""Packed pieces and token files give back each document's ids."""

import os
from collections import defaultdict

import numpy as np
import pytest
from llm.samples import ODD, sentence
from tokenizers import Tokenizer

from tickwise.llm import packing, token_scan

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ROWS = [
    *enumerate(ODD),
    (50, "It's a test<|endoftext|>of <|ENDOFTEXT|> odd\x1ctext, ΑΣ. İ I'VE 12,5%! naïve_name e\u0301t\u00e9"),
    *((60 + k, sentence("fr", 40 * k, k)) for k in range(30)),
]


def test_pieces_rebuild_every_document(documents):
    tokenizer = Tokenizer.from_file(PATH)
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in ROWS}
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in packing.pack(documents(ROWS, "start ids").repartition(4), PATH, 2, window=1000).collect():
        assert len(r.ids) == 4 * r.length and r.doc_tokens == len(want[r.doc_id])
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        windows[r.sequence_id].append((r.offset, r.length))
    assert {i: sum((ids for _, ids in sorted(p)), []) for i, p in pieces.items()} == want
    for held in windows.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [at for at, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 1000
    assert len(windows) <= 1.05 * sum(map(len, want.values())) / 1000 + 1


def test_repeated_and_no_documents(documents):
    assert packing.pack(documents([(1, "a"), (1, "a"), (None, "b")]), PATH, 2).count() == 3
    assert packing.pack(documents([]), PATH, 2).count() == 0


@pytest.mark.parametrize("block_bytes", [8 << 20, 30, 2])
def test_token_counts(documents, block_bytes):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    rows = [r for r in ROWS if len(r[1] or "") < 300]
    files = token_scan.write_token_files(documents(rows, "path").coalesce(2), PATH, 49407)
    ids = {r.path: r.doc_ids for r in files.collect()}
    counts = token_scan.count_tokens(files, 49407, block_bytes=block_bytes).collect()
    got = {ids[r.path][r.doc_no]: r.n_tokens for r in counts}
    assert len(counts) == len(rows)
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in rows}


def test_file_without_a_last_end(spark, tmp_path, documents):
    (tmp_path / "a.u16").write_bytes(np.array([5, 6, 9, 9, 7], "<u2").tobytes())
    files = spark.createDataFrame([(str(tmp_path / "a.u16"), 10), (str(tmp_path / "none"), 0)], "path string, bytes long")
    assert sorted((r.doc_no, r.first_token, r.n_tokens) for r in token_scan.count_tokens(files, 9).collect()) == [(0, 0, 2), (1, 3, 0), (2, 4, 1)]
    assert token_scan.write_token_files(documents([]), PATH, 49407).count() == 0


def test_scan_over_blocks_carries_no_lists(spark, tmp_path):
    (tmp_path / "a.u16").write_bytes(np.array([5, 9, 6, 9], "<u2").tobytes())
    counts = token_scan.count_tokens(spark.createDataFrame([(str(tmp_path / "a.u16"), 8)], "path string, bytes long"), 9)

    def nodes(plan):
        yield plan
        for i in range(plan.children().size()):
            yield from nodes(plan.children().apply(i))

    scans = [n.schema().simpleString() for n in nodes(counts._jdf.queryExecution().optimizedPlan()) if n.nodeName() == "Window"]
    assert scans and not any("array" in s for s in scans)
