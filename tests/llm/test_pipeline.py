"""Each stage of the corpus pipeline on odd documents, and all of them together."""

import corpus_pipeline as pipeline
import pytest
from llm.samples import ODD, sentence
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, documents):
    """A folder of small tables; texts and labels are made up for the test."""
    root = tmp_path_factory.mktemp("corpus")
    rows = [(i, sentence(("en", "de", "fr")[i % 3], 60, i) + (" you idiot scum" * 5 if i % 10 == 0 else ""), ("en", "de", "fr")[i % 3]) for i in range(400)]
    rows += [(1000 + i, rows[i][1], rows[i][2]) for i in range(1, 9)]  # exact copies
    rows += [(2000 + i, t) for i, t in enumerate(ODD)]
    rows += [(3000, sentence("en", 20, 77) + " and " + sentence("en", 30, 4000), "en")]
    documents(rows).write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(i % 10 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, sentence("en", 20, 77))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def test_stages_reject_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.schema == docs.schema
        kept[name] = {r.doc_id for r in out.select("doc_id").collect()}
    everything = {r.doc_id for r in docs.select("doc_id").collect()}
    assert {i for i in everything - kept["toxicity"] if i < 1000} == set(range(0, 400, 10))
    assert everything - kept["language"] == {2000, 2001, 2002, 2003, 2006}
    assert set(range(1, 9)) <= kept["near_duplicates"] and not kept["near_duplicates"] & set(range(1001, 1009))
    assert everything - kept["decontamination"] == {3000}


def test_whole_pipeline(spark, folder):
    packed = pipeline.run(spark, folder)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert not ids & {0, 10, 1001, 2000, 3000} and {1, 2, 3} <= ids


def test_stages_take_empty_tables(spark, folder, documents):
    for _, stage in pipeline.STAGES:
        assert stage(spark, documents([]), folder).count() == 0


def test_stages_keep_columns_named_like_their_own(spark, folder, documents):
    docs = documents([(i, sentence("en", 40, i)) for i in range(7000, 7020)], "score n_hit spans row copies _raw _vector id")
    docs = docs.withColumn("lang", F.lit("en"))
    for _, stage in pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns and out.count() == 20
        assert out.filter("score = 'own' and n_hit = 'own' and row = 'own' and _raw = 'own' and id = 'own'").count() == 20


def test_one_row_of_each_group_stays(spark, folder, documents):
    a, b, c = (sentence("en", 40, i) for i in (1, 2, 3))
    rows = [(5, a), (5, a), (3, a), (7, b), (7, b), (7, b), (None, b), (None, c), (None, c), (5, sentence("de", 40, 9))]
    out = pipeline.drop_near_duplicates(spark, documents(rows), folder)
    kept = sorted((r.doc_id or 0, r.text) for r in out.collect())
    assert kept == sorted([(3, a), (7, b), (0, c), (5, sentence("de", 40, 9))])
