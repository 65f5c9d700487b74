"""Readers for the landed tables, always with a declared schema.

``root`` is the folder that holds one Parquet dataset per table
(``<root>/<table>.parquet``). Column pruning and filters applied by callers
reach the Parquet scan, because nothing here forces a projection.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwise import schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, struct) -> DataFrame:
    return spark.read.schema(struct).parquet(table_path(root, name))


def bars_landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bars_landed", schema.BARS_LANDED)


def bar_fetches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_fetches", schema.BAR_FETCHES)


def instruments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "instruments", schema.INSTRUMENTS)


def csv_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_files", schema.CSV_FILES)


def csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_lines", schema.CSV_LINES)


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_scores", schema.MODEL_SCORES)


#: Landed files that a micro-batch takes. A stream that is behind catches up in few batches, as each has a fixed cost.
BATCH_BYTES = 256 * 2**20


def read_stream(spark: SparkSession, root: str, name: str, struct, bytes_per_batch: int = BATCH_BYTES):
    """The table as a file stream with a declared schema, files of ``bytes_per_batch``, but at least one, per micro-batch.

    A table stored as a folder of files streams from that folder; a table
    stored as a single file streams from its parent folder, filtered to its
    file name, since file streams watch folders.
    """
    path = table_path(root, name)
    local = path.removeprefix("file:")
    reader = spark.readStream.schema(struct).option("maxBytesPerTrigger", bytes_per_batch)
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(path))
    return reader.parquet(path)
