"""Held-out accuracy of the classifiers on small invented texts, and odd rows."""

import numpy as np
import pytest
from llm.samples import ODD, sentence
from pyspark.sql import functions as F

from tickwise.llm import language, quality, toxicity, url_filter

LANGS = ["en", "de", "fr"]


def test_language_spans_and_odd_texts(documents):
    train = documents([(i, sentence(LANGS[i % 3], 40, i), LANGS[i % 3]) for i in range(90)])
    model = language.fit(train, train.select("doc_id", F.col("lang").alias("label")))
    texts = [(200 + i, sentence(LANGS[i % 3], 15, 500 + i), LANGS[i % 3]) for i in range(30)]
    mixed = f"{sentence('en', 40, 1)}. {sentence('fr', 20, 2)}"
    rows = [*texts, (300, mixed), *((400 + i, t) for i, t in enumerate(ODD)), (500, "Привет, как дела")]
    found = {r.doc_id: r for r in language.identify(documents(rows, "score spans"), model).collect()}
    assert len(found) == len(rows)
    assert sum(found[i].lang_pred == lang for i, _, lang in texts) >= 29
    assert [(s.lang, s.words) for s in found[300].spans] == [("en", 40), ("fr", 20)]
    for i, text in enumerate(ODD):
        letters = any(c.isalpha() for c in text or "")
        assert (found[400 + i].lang_pred == "und") == (not letters)
        assert 0 <= found[400 + i].score <= 1


def test_language_path_is_the_best_one():
    rng = np.random.default_rng(2)
    counts = np.array([5, 0, 7, 1])
    scores = rng.normal(size=(13, 3)).astype(np.float32) * 3
    path = language.best_path(scores, counts, 2.0)
    for begin, n in zip(np.cumsum(counts) - counts, counts):
        total = {(): 0.0}
        for t in range(n):
            total = {(*p, k): v + scores[begin + t, k] - (2.0 if p and p[-1] != k else 0) for p, v in total.items() for k in range(3)}
        if n:
            assert tuple(path[begin : begin + n]) == max(total, key=total.get)


def test_without_anything_to_learn(documents, spark):
    docs, none = documents([(1, "a b"), (2, None)]), spark.createDataFrame([], "doc_id long, label int")
    assert {r.lang_pred for r in language.identify(docs, language.fit(docs, none)).collect()} == {"und"}
    assert {r.score for r in toxicity.score(docs, toxicity.fit(docs, none)).collect()} == {0.0}
    assert {r.score for r in quality.score(docs, quality.fit(docs, none)).collect()} == {0.5}


@pytest.mark.parametrize("method, limit", [(toxicity, 0.7), (quality, 0.5)])
def test_binary_classifiers(documents, spark, method, limit):
    # invented texts: label 1 holds one of a few made-up words here and there
    def text(i):
        words = sentence(LANGS[i % 3], 40, i).split()
        if i % 4 == 0:
            words[5::9] = ["zorblat"] * len(words[5::9])
        return " ".join(words)

    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1200)] + [(5000, None)], "doc_id long, label int")
    model = method.fit(documents([(i, text(i)) for i in range(1200)]), labels)
    rows = [(i, text(i)) for i in range(2000, 2200)]
    odd = [(3000 + i, t) for i, t in enumerate(ODD)]
    found = {r.doc_id: r.score for r in method.score(documents([*rows, *odd, odd[0]], "score"), model).collect()}
    assert all((found[i] >= limit) == (i % 4 == 0) for i, _ in rows)
    assert all(0 <= found[i] <= 1 for i, _ in odd)
    assert method.score(documents([]), model).count() == 0


RULES = {"com/": "allow", "bad.com/x/": "block", "www.bad.com/x/": "allow"}


def test_url_rules(spark):
    urls = ["http://a.com/", "https://BAD.com/x/1?q#f", "http://m.bad.com/x/", "http://www.bad.com/x/y", "http://notbad.com/x/", "http://a.com"]
    urls += ["http://a.org/x", "no scheme", "", None, "http://a.com?x=/y", "a://b\n.com/\n", "http://" + "y" * 20_000 + ".net/"]
    df = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filter.judge(df, RULES).collect()}
    rules = ["com/", "bad.com/x/", "bad.com/x/", "www.bad.com/x/", "com/"] + [None] * 6 + ["com/", None]
    assert [found[i].rule for i in range(len(urls))] == rules
    assert [found[i].verdict for i in range(5)] == ["allow", "block", "block", "allow", "allow"]
    assert (found[1].host, found[1].path) == ("bad.com", "/x/1")
    assert {(found[i].host, found[i].path) for i in (7, 8, 9)} == {("", "")}
    assert {r.verdict for r in found.values()} <= {"allow", "block"}
    assert url_filter.judge(df.limit(0), RULES).count() == 0


def test_url_model_learns_from_rules(spark):
    rows = [(f"http://good{i % 7}.com/page/{i % 9}",) for i in range(300)]
    rows += [(f"http://spam.net/x/{i}{i}{i}?a={i}&b={i * 7}&c={i * 3}",) for i in range(300)]
    unknown = [(f"http://s.org/x/{i}{i}{i}?a={i}&b={i * 7}&c={i * 3}",) for i in range(300, 340)] + [("http://nice.org/page/3",)] * 40
    found = url_filter.judge(spark.createDataFrame(rows + unknown, "url string"), {"com/": "allow", "net/": "block"}).filter("rule is null")
    right = found.filter((F.col("verdict") == "block") == F.contains("url", F.lit("?"))).count()
    assert right >= 0.9 * len(unknown)
