from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table with the columns of ``documents`` from (doc_id, text) or (doc_id, text, lang) rows."""

    def make(rows, extra=""):
        rows = [(r[0], r[1], r[2] if len(r) > 2 else None, None, None) for r in rows]
        df = spark.createDataFrame(rows, DOCUMENT)
        for name in extra.split():  # columns named like those that operators add
            from pyspark.sql import functions as F

            df = df.withColumn(name, F.lit("own"))
        return df

    return make
