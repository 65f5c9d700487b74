"""Jobs over the tables of a folder: ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``.

Each reads its whole table, applies one operator of this package and returns
one row per input row, with digests in place of long texts and files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (
    decontaminate,
    language,
    packing,
    quality,
    rotation_codes,
    simhash,
    token_scan,
    toxicity,
    url_filter,
    warc,
)

TOKENIZER = "word_bpe_49k.json"
#: ``<|endoftext|>`` of that tokenizer.
END_OF_TEXT = 49407
PACKED_END = 2
TOXIC_FROM = 0.7
GOOD_FROM = 0.5
SAME_VECTOR = 0.93
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out(parts: int, part: int) -> Column:
    """True for documents kept from training: those in one part of their ids' CRC-32."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts == part


def warc_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read back each one's payload size, digest and kind of record."""
    pages = table(spark, folder, "pages")
    payload = F.col("html").cast("binary").alias("payload")
    records = pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), payload)
    archives = warc.write_archives(warc.mark_revisits(records))
    found = warc.payloads(warc.read_chunks(archives))
    ids = {"page_id": F.col("record_id").cast("long"), "refers_to": F.col("refers_to").cast("long")}
    return found.withColumns(ids).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, learned from labelled documents."""
    docs, kept = table(spark, folder, "documents"), held_out(3, 1)
    labels = table(spark, folder, "labels").filter(~kept).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.fit(docs, labels))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored.select("doc_id", kept.alias("held_out"), "score", predicted.alias("predicted"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document, learned from documents whose language is known."""
    docs, kept = table(spark, folder, "documents"), held_out(5, 0)
    model = language.fit(docs, docs.filter(~kept).select("doc_id", F.col("lang").alias("label")))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", kept.alias("held_out"), "lang_pred", "score"
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's near-duplicates: how many it links to, their group, and whether it represents it."""
    found = rotation_codes.near_duplicates(table(spark, folder, "embeddings"), SAME_VECTOR)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies among the packed training sequences."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_path(), PACKED_END)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_shared_passages(docs, table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from labelled documents."""
    docs, kept = table(spark, folder, "documents"), held_out(3, 1)
    labels = table(spark, folder, "labels").filter(~kept).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(docs.select("doc_id", "text"), quality.fit(docs, labels))
    predicted = (F.col("score") >= GOOD_FROM).cast("int")
    return scored.select("doc_id", kept.alias("held_out"), "score", predicted.alias("predicted"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to flat token files, then count each one's tokens by scanning the files."""
    files = token_scan.write_token_files(table(spark, folder, "documents"), tokenizer_path(), END_OF_TEXT)
    names = files.select("path", F.posexplode("doc_ids").alias("doc_no", "doc_id"))
    counts = token_scan.count_tokens(files, END_OF_TEXT)
    return counts.join(names.hint("merge"), ["path", "doc_no"]).select("doc_id", "n_tokens", "path", "first_token")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its URL: by rule, or by a model trained on the URLs that rules decide."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")
