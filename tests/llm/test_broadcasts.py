"""What operators broadcast must load in workers that don't have this package."""

import os
import pickle
import subprocess
import sys
import tempfile

import numpy as np
import pytest
from llm.samples import sentence

from tickwise.llm import decontaminate, language, quality, toxicity


def use(spark, docs, name):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, label int")
    if name == "decontamination":
        return decontaminate.find_shared_passages(docs, docs.selectExpr("doc_id item_id", "text"))
    if name == "language":
        return language.identify(docs, language.fit(docs, docs.selectExpr("doc_id", "lang label")))
    module = {"toxicity": toxicity, "quality": quality}[name]
    return module.score(docs, module.fit(docs, labels))


@pytest.mark.parametrize("name", ["toxicity", "quality", "decontamination", "language"])
def test_broadcasts_hold_no_class_of_the_package(spark, documents, monkeypatch, name):
    docs = documents([(i, sentence(("en", "de")[i % 2], 20, i), ("en", "de")[i % 2]) for i in range(40)])
    held = []
    context = type(spark.sparkContext)
    real = context.broadcast
    monkeypatch.setattr(context, "broadcast", lambda self, value: held.append(value) or real(self, value))
    use(spark, docs, name)
    assert held
    with tempfile.TemporaryDirectory() as empty:
        path = os.path.join(empty, "values")
        with open(path, "wb") as out:
            pickle.dump(held, out)
        code = f"import pickle; pickle.load(open({path!r}, 'rb'))"
        subprocess.run([sys.executable, "-c", code], cwd=empty, env={"PATH": os.environ["PATH"]}, check=True)


def test_more_languages_than_a_byte_can_number():
    scores = np.zeros((5, 200), np.float32)
    scores[:, 150] = 9.0
    assert language.best_path(scores, np.array([3, 2])).tolist() == [150] * 5


def test_a_script_of_no_known_language_speaks_for_none(spark, documents):
    docs = documents([(i, sentence(("en", "de")[i % 2], 20, i), ("en", "de")[i % 2]) for i in range(40)])
    model = language.fit(docs, docs.selectExpr("doc_id", "lang label"))
    found = language.identify(documents([(1, "สวัสดีชาวโลก"), (2, sentence("en", 9, 1))]), model)
    scores = {r.doc_id: r.score for r in found.collect()}
    assert scores[1] == 0 and scores[2] > 0.9
