from __future__ import annotations

import datetime as dt

import duckdb
import pytest

import compare
import csv_plain
from tickwise.plans import csv_jobs


def _lines_and_files(root: str):
    con = duckdb.connect()
    lines = con.execute(f"SELECT file_path, line_no, text FROM read_parquet('{root}/csv_lines.parquet')").fetchall()
    files = dict(con.execute(f"SELECT file_path, symbol FROM read_parquet('{root}/csv_files.parquet')").fetchall())
    return files, lines


def _rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(r))
    return sorted(out, key=lambda t: (t[0], t[1]))


def test_header_layouts_match_sql(spark):
    root = compare.data_dir("sf0.01")
    compare.assert_same_rows(
        csv_jobs.csv_header_layouts(spark, root), compare.duckdb_frame(root, csv_jobs.CSV_HEADER_LAYOUTS_SQL)
    )


def test_union_keeps_every_row_of_both_sources(spark):
    root = compare.data_dir("odd")
    out = csv_jobs.union_bar_sources(spark, root)
    assert out.columns == csv_jobs.UNION_COLUMNS
    landed = compare.duckdb_frame(root, csv_jobs.WRITE_SYMBOL_CSV_SQL)
    csv_rows = csv_jobs.csv_text.clean_bars(csv_jobs._parsed(spark, root)).count()
    assert out.where("file_path IS NULL").count() == len(landed)
    assert out.where("file_path IS NOT NULL").count() == csv_rows
    assert out.where("file_path IS NOT NULL AND adj_close IS NOT NULL").count() == 0
