"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before kept. All but the last
return the columns of ``documents``. ``run`` stores every stage's result in
the shared work folder, so a stage never repeats the work before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import decontaminate, language, packing, queries, simhash, toxicity
from tickwise.workspace import new_run_dir

#: A main language with a smaller share of the letters rejects a document.
LEAST_SHARE = 0.3


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with other names for all columns but the id and text, so that none clashes with one that a stage adds."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)])


def _keep(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """Rows of ``docs`` whose judged form meets ``condition``."""
    apart = _apart(docs)
    return judge(apart).filter(condition).select(*apart.columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not judged toxic; learns from all labelled documents.

    Null and empty texts are scored like texts without words; repeated rows are judged alike.
    """
    labels = queries.table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit(docs, labels)
    return _keep(docs, lambda d: toxicity.score(d, model), f"score < {queries.TOXIC_FROM}")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters and a main language; null and empty texts have none."""
    model = language.fit(docs, docs.select("doc_id", F.col("lang").alias("label")))
    known = f"lang_pred <> '{language.UNKNOWN}' and score >= {LEAST_SHARE}"
    return _keep(docs, lambda d: language.identify(d, model), known)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id; rows without id come last.

    Of rows repeated with the same id and text one stays. Null, empty and blank texts are one group.
    """
    columns, docs = docs.columns, _apart(docs)
    row = F.xxhash64("doc_id", "text")  # stands for a row, as ids may be null or repeated
    found = simhash.near_duplicates(docs.select(row.alias("doc_id"), "text"), shingle=4, bits=4)
    found = found.groupBy(F.col("doc_id").alias("row")).agg(F.first("component_id").alias("group"), F.count("*").alias("copies"))
    ids = docs.groupBy(row.alias("row")).agg(F.min("doc_id").alias("id"))
    # as tables, their size is known before the joins, which move no text if they are small
    folder = new_run_dir(spark, "repeated-documents")
    found.join(ids, "row").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    first = F.min(F.struct(F.col("id").isNull(), "id", "row", "copies"))
    rows.groupBy("group").agg(first.alias("first")).select("first.row", "first.copies").write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")
    repeated = kept.filter("copies > 1")
    rows.join(kept.filter("copies = 1"), "row", "left_anti").select("row").write.parquet(f"{folder}/dropped")

    single = docs.join(spark.read.parquet(f"{folder}/dropped"), row == F.col("row"), "left_anti")
    if repeated.isEmpty():
        return single.toDF(*columns)
    copies = docs.join(repeated, row == F.col("row"), "left_semi")
    one = copies.groupBy(row).agg(F.first(F.struct(*docs.columns)).alias("one")).select("one.*")
    return single.unionByName(one).toDF(*columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item; null and empty texts share none."""
    items = queries.table(spark, sf_dir, "benchmark")
    return _keep(docs, lambda d: decontaminate.find_shared_passages(d, items), "n_hit = 0")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, as pieces of packed training sequences."""
    return packing.pack(docs, queries.tokenizer_path(), queries.PACKED_END)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
