"""Jobs over raw CSV downloads and the CSV exports of curated bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.plans.bars import CURATED_BARS_SQL, curated_bars, with_display_symbol
from tickwise.sources import csv_text, sinks, tables
from tickwise.workspace import work_root


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return csv_text.parsed_lines(tables.csv_files(spark, root), tables.csv_lines(spark, root))


def clean_csv_bars(spark: SparkSession, root: str) -> DataFrame:
    """Typed bars from the raw CSV downloads, each file read with its own header.

    Rows are range-partitioned and sorted by ``(file_path, date)``, so each
    file's rows come out in date order even when one file fills many tasks.
    """
    out = csv_text.clean_bars(_parsed(spark, root))
    return out.repartitionByRange("file_path", "date").sortWithinPartitions("file_path", "date")


def csv_header_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Each raw CSV file's column names after normalisation and alias repair."""
    return csv_text.header_layouts(tables.csv_files(spark, root), tables.csv_lines(spark, root))


def csv_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every raw CSV data line the cleaning drops, with the reason."""
    return csv_text.rejects(_parsed(spark, root))


def _tagged_bars(spark: SparkSession, root: str) -> DataFrame:
    return with_display_symbol(curated_bars(spark, root), tables.instruments(spark, root)).withColumnRenamed(
        "bar_date", "date"
    )


def write_symbol_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export curated bars as one CSV folder per display symbol, in place of the last such export; read back."""
    exports = f"{work_root(spark)}/exports/bars_by_symbol"
    sinks.publish(spark, exports, lambda path: sinks.write_symbol_csv(_tagged_bars(spark, root), path))
    return sinks.read_symbol_csv(spark, sinks.current_export(spark, exports))


def write_combined_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export all curated bars as one CSV dataset, in place of the last such export; read back."""
    exports = f"{work_root(spark)}/exports/all_bars"
    sinks.publish(spark, exports, lambda path: sinks.write_combined_csv(_tagged_bars(spark, root), path))
    return sinks.read_combined_csv(spark, sinks.current_export(spark, exports))


UNION_COLUMNS = ["symbol", "bar_date", "open", "high", "low", "close", "adj_close", "volume", "file_path", "line_no"]


def union_bar_sources(spark: SparkSession, root: str) -> DataFrame:
    """Curated landed bars and cleaned CSV bars stacked by column name, duplicates kept."""
    landed = _tagged_bars(spark, root).withColumnRenamed("date", "bar_date")
    landed = landed.select("symbol", "bar_date", "open", "high", "low", "close", "adj_close", "volume")
    csv = csv_text.clean_bars(_parsed(spark, root)).withColumnRenamed("date", "bar_date")
    return landed.unionByName(csv, allowMissingColumns=True).select(*UNION_COLUMNS)


_TAGGED_SQL = CURATED_BARS_SQL + """
, tagged AS (
  SELECT CASE WHEN i.symbol IS NULL OR trim(i.symbol) = '' THEN b.ticker ELSE trim(i.symbol) END AS symbol,
         b.bar_date AS date, b.open, b.high, b.low, b.close, b.volume, b.adj_close
  FROM bars b LEFT JOIN instruments i ON i.ticker = b.ticker
)
"""

WRITE_SYMBOL_CSV_SQL = _TAGGED_SQL + "SELECT symbol, date, open, high, low, close, volume FROM tagged"
WRITE_COMBINED_CSV_SQL = _TAGGED_SQL + "SELECT date, open, high, low, close, volume, symbol FROM tagged"

CSV_HEADER_LAYOUTS_SQL = """
WITH h AS (
  SELECT file_path, list_transform(string_split(regexp_replace(text, '\\r$', ''), ','), lambda x: lower(trim(x))) AS n0
  FROM csv_lines WHERE line_no = 1
), h1 AS (
  SELECT file_path,
         CASE WHEN list_contains(n0, 'date') THEN n0
              ELSE list_transform(n0, lambda x: CASE WHEN x = 'timestamp' THEN 'date' ELSE x END) END AS n1
  FROM h
), h2 AS (
  SELECT file_path, n1,
         CASE WHEN list_contains(n1, 'adj close') THEN 'adj close' WHEN list_contains(n1, 'adj_close') THEN 'adj_close'
              WHEN list_contains(n1, 'adjclose') THEN 'adjclose' END AS alias
  FROM h1
), h3 AS (
  SELECT file_path,
         CASE WHEN NOT list_contains(n1, 'close') AND alias IS NOT NULL
              THEN list_transform(n1, lambda x: CASE WHEN x = alias THEN 'close' ELSE x END) ELSE n1 END AS columns
  FROM h2
)
SELECT f.file_path, coalesce(h3.columns, []::VARCHAR[]) AS columns,
       coalesce(list_contains(h3.columns, 'date'), false) AS has_date,
       coalesce(list_contains(h3.columns, 'close'), false) AS has_close
FROM csv_files f LEFT JOIN h3 USING (file_path)
"""
