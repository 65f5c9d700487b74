"""WARC archives written and read as streams.

Writing finds payloads that are stored already and refers to them. Reading
yields rows of record and chunk number, each chunk with the digest of the
payload up to its end, so no record is ever held whole in memory.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.files import create, located
from tickwise.llm.text import slices
from tickwise.workspace import new_run_dir, work_root

CHUNK_BYTES = 1 << 20
#: Smaller payloads are stored again each time.
LEAST_SHARED = 1000
ID = "urn:x-record:"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = """record_id string, record_type string, target_uri string, refers_to string, header_digest string,
 chunk_no long, data binary, bytes_so_far long, digest_so_far string, is_last boolean"""


def mark_revisits(records: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """``record_id`` (long), ``uri`` and ``payload`` of ``records`` with ``digest`` and ``refers_to``.

    Of equal payloads of at least ``least`` bytes, that with the largest id is
    stored and the others refer to it. A null payload is an empty one.
    """
    spark = records.sparkSession
    payload = F.coalesce("payload", F.lit("").cast("binary")).alias("payload")
    records = records.select("record_id", "uri", payload).withColumn("digest", F.unhex(F.sha1("payload")))
    shared = records.filter(F.octet_length("payload") >= least).groupBy("digest")
    shared = shared.agg(F.max("record_id").alias("stored"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # as a table, its size is known before the join, which then moves no payload if it is small
    folder = new_run_dir(spark, "shared-payloads")
    shared.write.parquet(folder)
    marked = records.join(spark.read.parquet(folder), "digest", "left")
    return marked.withColumn("refers_to", F.when(F.col("record_id") < F.col("stored"), F.col("stored"))).drop("stored")


def record(key: int | None, uri: str | None, payload: bytes, digest: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member of its own."""
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in uri or "")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID}{'' if key is None else key}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
        "Content-Type": "application/http;msgtype=response",
    }
    body = HTTP
    if refers_to is None:
        body += payload
    else:
        head |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{ID}{refers_to}>"}
    head["Content-Length"] = str(len(body))
    lines = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(lines.encode()) + packer.compress(body + b"\r\n\r\n") + packer.flush()


def write_archives(records: DataFrame) -> DataFrame:
    """Write ``records`` (``record_id``, ``uri``, ``payload``, ``digest``, ``refers_to``); returns the archives' ``path``."""
    spark = records.sparkSession
    folder = new_run_dir(spark, "warc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri = out = None
        for batch in slices(batches):
            if out is None:
                uri, out = create(folder, ".warc.gz")
            columns = [batch.column(c) for c in ("record_id", "uri", "payload", "digest", "refers_to")]
            for row in zip(*(column.to_pylist() for column in columns)):
                out.write(record(*row))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([uri])], names=["path"])

    work_root(spark)
    return records.select("record_id", "uri", "payload", "digest", "refers_to").mapInArrow(run, "path string").checkpoint()


def chunks_of(stream: gzip.GzipFile, size: int) -> Iterator[tuple]:
    """The rows of one archive, read from front to back."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        left = int(head.get("content-length", 0))
        if head.get("content-type", "").startswith("application/http"):
            while left and (line := stream.readline(left)):
                left -= len(line)
                if line in (b"\r\n", b"\n"):
                    break
        record_id, refers = (head.get(k, "").strip("<>").removeprefix(ID) or None for k in ("warc-record-id", "warc-refers-to"))
        stated = head.get("warc-payload-digest", "").removeprefix("sha1:")
        stated = base64.b32decode(stated).hex() if len(stated) == 32 else stated.lower() or None
        digest, number, total = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(size, left)) if left else b""
            left = left - len(data) if data else 0  # an archive may be cut off
            digest.update(data)
            total += len(data)
            yield (
                record_id, head.get("warc-type"), head.get("warc-target-uri"), refers, stated,
                number, data, total, digest.hexdigest(), left == 0,
            )
            number += 1
            if left == 0:
                break


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of all records in the archives at ``path``.

    A record has one row for each ``chunk_bytes`` of payload, at least one.
    ``bytes_so_far`` and ``digest_so_far`` (SHA-1) cover the payload up to the
    chunk's end; with ``is_last`` they are the whole payload's.
    ``header_digest`` is the digest that the record states, which a revisit
    has of the payload it refers to.
    """
    names = [f.split()[0] for f in CHUNKS.split(",")]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in batches:
            for uri in paths.column("path").to_pylist():
                store, path = located(uri)
                rows, held = [], 0
                with store.open_input_file(path) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in chunks_of(stream, chunk_bytes):
                        rows.append(row)
                        held += len(row[6]) + 200
                        if held > 4 * CHUNK_BYTES:
                            yield batch(rows)
                            rows, held = [], 0
                if rows:
                    yield batch(rows)

    return archives.select("path").mapInArrow(run, CHUNKS)


def payloads(chunks: DataFrame) -> DataFrame:
    """One row per record: ``record_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    A revisit has the size of the payload that it refers to, null if that
    record isn't there.
    """
    work_root(chunks.sparkSession)
    last = chunks.filter("is_last").select("record_id", "record_type", "refers_to", "header_digest", "bytes_so_far", "digest_so_far")
    last = last.checkpoint()
    revisit = F.col("record_type") == "revisit"
    stored = last.filter(~revisit).join(last.filter(revisit).select(F.col("refers_to").alias("record_id")).distinct(), "record_id")
    sizes = stored.groupBy(F.col("record_id").alias("refers_to")).agg(F.max("bytes_so_far").alias("stored_bytes"))
    return last.join(sizes, "refers_to", "left").select(
        "record_id",
        F.when(revisit, F.col("stored_bytes")).otherwise(F.col("bytes_so_far")).alias("payload_bytes"),
        F.when(revisit, F.col("header_digest")).otherwise(F.col("digest_so_far")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
