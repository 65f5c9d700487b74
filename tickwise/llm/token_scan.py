"""Count tokens of documents in flat token files that have no index.

A token file is the ids of one document after another, each closed by an
end-of-document id. Tasks search blocks of it for that id, all at once, and a
prefix scan over the blocks joins the documents that cross their borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.files import create, located
from tickwise.llm.text import lists, slices
from tickwise.llm.tokens import word_ids
from tickwise.workspace import new_run_dir, work_root

BLOCK_BYTES = 8 << 20


def write_token_files(docs: DataFrame, tokenizer: str, end: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write token files of unsigned 16-bit ids; returns ``path``, ``bytes`` and the ``doc_ids`` in each.

    ``end`` closes each document; its name in a text is ordinary text. A null
    or empty text is the end id alone.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "token-files")
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, size, out, uri = word_ids(tokenizer, plain_specials=True), [], 0, None, None
        for batch in slices(batches):
            if out is None:
                uri, out = create(folder, ".u16")
            ids, _ = encoder.encode(batch.column("text"), end)
            out.write(ids.astype("<u2").tobytes())
            size += 2 * len(ids)
            held.append(batch.column("doc_id"))
        if out is not None:
            out.close()
            keys = pa.concat_arrays(held)
            row = [pa.array([uri]), pa.array([size]), lists(keys, np.array([len(keys)]))]
            yield pa.RecordBatch.from_arrays(row, names=["path", "bytes", "doc_ids"])

    work_root(spark)
    return docs.mapInArrow(run, f"path string, bytes long, doc_ids array<{id_type}>").checkpoint()


def count_tokens(files: DataFrame, end: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path``, ``doc_no`` (from 0), ``first_token`` and ``n_tokens`` of every document in ``files``.

    ``files``: ``path`` and ``bytes``. The end id isn't counted; ids after the
    last one are a document too. An empty file has no documents.
    """
    width = np.dtype(dtype).itemsize
    block = block_bytes // width * width
    blocks = files.filter("bytes > 0").select("path", "bytes", F.explode(F.expr(f"sequence(0L, bytes - 1, {block}L)")).alias("at"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, at in zip(*(batch.column(c).to_pylist() for c in ("path", "bytes", "at"))):
                store, name = located(path)
                with store.open_input_file(name) as held:
                    ids = np.frombuffer(held.read_at(min(block, size - at), at), dtype)
                ends = np.flatnonzero(ids == end) + at // width
                if at + block >= size and ids[-1] != end:
                    ends = np.append(ends, size // width)
                row = [pa.array([path]), pa.array([at]), lists(pa.array(ends), np.array([len(ends)]))]
                yield pa.RecordBatch.from_arrays(row, names=["path", "at", "ends"])

    work_root(files.sparkSession)
    found = blocks.repartition("path", "at").mapInArrow(run, "path string, at long, ends array<long>").checkpoint()
    # the scan takes a file's blocks through one task, so it gets two numbers of each, not the ends
    sizes = found.select("path", "at", F.size("ends").alias("n"), F.array_max("ends").alias("end"))
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    scanned = sizes.select(
        "path",
        "at",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("docs_before"),
        F.coalesce(F.max("end").over(before), F.lit(-1)).alias("end_before"),
    )
    found = found.join(scanned, ["path", "at"])
    document = F.explode(F.arrays_zip(F.col("ends").alias("end"), F.expr("concat(array(end_before), ends)").alias("last"), F.expr("sequence(0, size(ends))").alias("k")))
    found = found.select("path", "docs_before", document.alias("d")).filter("d.end is not null")
    return found.select(
        "path",
        (F.col("docs_before") + F.col("d.k")).alias("doc_no"),
        (F.col("d.last") + 1).alias("first_token"),
        (F.col("d.end") - F.col("d.last") - 1).alias("n_tokens"),
    )
