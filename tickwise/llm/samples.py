"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of up to ``rows`` labelled documents, always the same ones.

    Documents are drawn by a hash of their id. Only the drawn ids and labels,
    at most ``rows`` of them, are broadcast, so texts are not shuffled.
    Labels or ids that are null are left out.
    """
    drawn = labels.select("doc_id", "label").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
