"""WARC archives give back every payload, in chunks."""

import hashlib

from tickwise.llm import warc

SCHEMA = "record_id long, uri string, payload binary, stored string"


def test_round_trip(spark):
    big, shared = b"\x00\r\n\r\nWARC/1.1\r\n" * 900, b"same page " * 200
    rows = [
        (1, "http://a/\r\nX: y", big, ""), (2, None, b"", ""), (3, "http://é/ b", shared, ""), (4, "x", shared, ""), (5, "x", shared, ""),
        (6, "x", b"small", ""), (7, "x", b"small", ""), (8, "x", None, ""),
    ]
    records = spark.createDataFrame(rows, SCHEMA).repartition(3)
    chunks = warc.read_chunks(warc.write_archives(warc.mark_revisits(records)), 1000).cache()
    held = {}
    for r in chunks.orderBy("record_id", "chunk_no").collect():
        assert len(r.data) <= 1000
        held[r.record_id] = held.get(r.record_id, b"") + r.data
        assert r.bytes_so_far == len(held[r.record_id])
        assert r.digest_so_far == hashlib.sha1(held[r.record_id]).hexdigest()
    assert held["1"] == big and held["5"] == shared and held["3"] == b""
    assert chunks.filter("is_last").count() == len(rows)
    got = {r.record_id: r for r in warc.payloads(chunks).collect()}
    for key, _, payload, _ in rows:
        r = got[str(key)]
        again = payload == shared and key < 5
        assert (r.payload_bytes, r.payload_digest) == (len(payload or b""), hashlib.sha1(payload or b"").hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "5") if again else ("response", None))


def test_no_records(spark):
    records = warc.mark_revisits(spark.createDataFrame([], SCHEMA))
    assert warc.payloads(warc.read_chunks(warc.write_archives(records))).count() == 0
