"""Jobs over the landed bar downloads: curation, scans, tagging and quality.

Each job takes the folder holding the landed tables and returns a
DataFrame. Jobs that must persist a table write it under the session's
work folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.curate import BAR_COLUMNS, bar_rejects, latest_valid_bars
from tickwise.sources import tables
from tickwise.workspace import new_run_dir

# Shared first step of every bar query in SQL: the newest valid version per bar.
CURATED_BARS_SQL = """
WITH valid AS (
  SELECT * FROM bars_landed
  WHERE open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND close > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, bar_date ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM valid
), bars AS (
  SELECT ticker, bar_date, open, high, low, close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         volume, fetch_id, fetched_at
  FROM ranked WHERE rn = 1
)
"""


def curated_bars(spark: SparkSession, root: str) -> DataFrame:
    """The newest valid version of every landed bar (not persisted)."""
    return latest_valid_bars(tables.bars_landed(spark, root))


def write_curated(bars: DataFrame, path: str) -> DataFrame:
    """Write curated bars partitioned by ticker and read them back.

    Partitioning by ticker lets per-ticker readers prune files; inside a
    partition rows are clustered by date. A stopped run leaves no committed
    output, so running again gives the same table.
    """
    spark = bars.sparkSession
    (
        bars.repartition("ticker")
        .sortWithinPartitions("ticker", "bar_date")
        .write.mode("errorifexists")
        .partitionBy("ticker")
        .parquet(path)
    )
    from tickwise import schema

    return spark.read.schema(schema.CURATED_BARS).parquet(path).select(*BAR_COLUMNS)


def ingest_landed_bars(spark: SparkSession, root: str) -> DataFrame:
    """Curate all landed downloads into the daily-bar table, quarantining invalid rows."""
    out = new_run_dir(spark, "ingest_landed_bars")
    landed = tables.bars_landed(spark, root)
    bar_rejects(landed).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return write_curated(latest_valid_bars(landed), f"{out}/bars")


INGEST_LANDED_BARS_SQL = CURATED_BARS_SQL + "SELECT * FROM bars"

SCAN_START = dt.date(2005, 1, 1)
SCAN_END = dt.date(2025, 1, 1)


def scan_bars(bars: DataFrame, tickers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Bars of the tickers listed in ``tickers`` with ``start <= bar_date < end``.

    The ticker list is joined (a semi join the planner broadcasts when it is
    small) rather than inlined, so it may be as long as the universe.
    """
    rows = bars.where((F.col("bar_date") >= F.lit(start)) & (F.col("bar_date") < F.lit(end)))
    return rows.join(tickers.select("ticker").distinct(), "ticker", "left_semi")


def scan_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Equity and future bars plus the hot ``ZKO=F`` series, 2005 to 2024."""
    inst = tables.instruments(spark, root)
    chosen = inst.where(F.col("asset_class").isin("equity", "future")).select("ticker")
    chosen = chosen.unionByName(spark.createDataFrame([("ZKO=F",)], "ticker string"))
    rows = scan_bars(curated_bars(spark, root), chosen, SCAN_START, SCAN_END)
    return rows.select("ticker", "bar_date", "open", "high", "low", "close", "volume")


SCAN_BARS_SQL = CURATED_BARS_SQL + """
SELECT ticker, bar_date, open, high, low, close, volume FROM bars
WHERE bar_date >= DATE '2005-01-01' AND bar_date < DATE '2025-01-01'
  AND ticker IN (SELECT ticker FROM instruments WHERE asset_class IN ('equity', 'future') UNION SELECT 'ZKO=F')
"""

LOOKBACK_AS_OF = dt.date(2026, 6, 30)
LOOKBACK_DAYS = 1825


def lookback(bars: DataFrame, as_of: dt.date, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Bars in ``[as_of - days, as_of)``: a trailing calendar window, end excluded."""
    start = as_of - dt.timedelta(days=days)
    return bars.where((F.col("bar_date") >= F.lit(start)) & (F.col("bar_date") < F.lit(as_of)))


def lookback_bars(spark: SparkSession, root: str) -> DataFrame:
    """The last five years (1825 days) of bars before 2026-06-30."""
    rows = lookback(curated_bars(spark, root), LOOKBACK_AS_OF)
    return rows.select("ticker", "bar_date", "open", "high", "low", "close", "volume")


LOOKBACK_BARS_SQL = CURATED_BARS_SQL + """
SELECT ticker, bar_date, open, high, low, close, volume FROM bars
WHERE bar_date >= DATE '2026-06-30' - INTERVAL 1825 DAY AND bar_date < DATE '2026-06-30'
"""


def with_display_symbol(rows: DataFrame, instruments: DataFrame) -> DataFrame:
    """``rows`` with ``symbol``, the trimmed display symbol, else the ticker itself, and ``asset_class``.

    The instrument universe is one row per ticker, a dimension far smaller
    than the bars; the planner may broadcast it.
    """
    joined = rows.join(instruments.select("ticker", "symbol", "asset_class"), "ticker", "left")
    sym = F.trim(F.col("symbol"))
    return joined.withColumn("symbol", F.when(sym.isNull() | (sym == ""), F.col("ticker")).otherwise(sym))


def display_symbols(tickers: DataFrame, instruments: DataFrame) -> DataFrame:
    """``(ticker, symbol, asset_class)`` of each ticker."""
    return with_display_symbol(tickers, instruments).select("ticker", "symbol", "asset_class")


def tag_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker with bars and its display symbol and asset class."""
    tickers = curated_bars(spark, root).select("ticker").distinct()
    return display_symbols(tickers, tables.instruments(spark, root))


TAG_SYMBOLS_SQL = CURATED_BARS_SQL + """
SELECT t.ticker,
       CASE WHEN i.symbol IS NULL OR trim(i.symbol) = '' THEN t.ticker ELSE trim(i.symbol) END AS symbol,
       i.asset_class
FROM (SELECT DISTINCT ticker FROM bars) t LEFT JOIN instruments i ON i.ticker = t.ticker
"""


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Curated bars per ticker, plus a total row whose ticker is NULL."""
    counts = curated_bars(spark, root).rollup("ticker").agg(F.count(F.lit(1)).alias("bars"))
    return counts.select("ticker", "bars")


ROW_COUNTS_SQL = CURATED_BARS_SQL + """
SELECT ticker, count(*) AS bars FROM bars GROUP BY ROLLUP (ticker)
"""


def bar_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: landed rows, repeats, invalid rows, distinct and revised bars, downloads, coverage.

    Rows are first collapsed to distinct rows (a grouping on every column,
    combined map-side; Spark groups NULL with NULL and NaN with NaN), then to distinct valid bar dates, and only then
    grouped per ticker, so a hot ticker's hundreds of versions per bar are
    reduced before any ticker-level shuffle.
    """
    from tickwise.operators.curate import valid_bar

    landed = tables.bars_landed(spark, root)
    cols = landed.columns
    distinct_rows = landed.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    distinct_rows = distinct_rows.withColumn("valid", valid_bar())
    values = ["open", "high", "low", "close", "adj_close", "volume"]
    per_date = (
        distinct_rows.where("valid")
        .select("ticker", "bar_date", *values)
        .distinct()
        .groupBy("ticker", "bar_date")
        .agg(F.count(F.lit(1)).alias("_v"))
    )
    per_ticker_rows = distinct_rows.groupBy("ticker").agg(
        F.sum("copies").alias("landed_rows"),
        F.sum(F.col("copies") - 1).alias("duplicate_rows"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid_rows"),
        F.countDistinct("fetch_id").alias("downloads"),
    )
    per_ticker_dates = per_date.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bar_dates"),
        F.count(F.when(F.col("_v") > 1, 1)).alias("revised_bars"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
    )
    out = per_ticker_rows.join(per_ticker_dates, "ticker", "left")
    return out.select(
        "ticker",
        "landed_rows",
        "duplicate_rows",
        "invalid_rows",
        F.coalesce("bar_dates", F.lit(0)).cast("bigint").alias("bar_dates"),
        F.coalesce("revised_bars", F.lit(0)).cast("bigint").alias("revised_bars"),
        "downloads",
        "first_date",
        "last_date",
    )


BAR_QUALITY_SUMMARY_SQL = """
WITH d AS (
  SELECT fetch_id, ticker, bar_date, open, high, low, close, adj_close, volume, fetched_at, count(*) AS copies
  FROM bars_landed GROUP BY ALL
), v AS (
  SELECT *, coalesce(open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
            AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close) AND close > 0,
            false) AS valid
  FROM d
), dates AS (
  SELECT ticker, bar_date, count(*) AS versions
  FROM (SELECT DISTINCT ticker, bar_date, open, high, low, close, adj_close, volume FROM v WHERE valid)
  GROUP BY ALL
)
SELECT t.ticker, CAST(landed_rows AS BIGINT) AS landed_rows, CAST(duplicate_rows AS BIGINT) AS duplicate_rows,
       invalid_rows, coalesce(bar_dates, 0) AS bar_dates, coalesce(revised_bars, 0) AS revised_bars, downloads,
       first_date, last_date
FROM (SELECT ticker, sum(copies) AS landed_rows, sum(copies - 1) AS duplicate_rows,
             count(*) FILTER (WHERE NOT valid) AS invalid_rows, count(DISTINCT fetch_id) AS downloads
      FROM v GROUP BY ticker) t
LEFT JOIN (SELECT ticker, count(*) AS bar_dates, count(*) FILTER (WHERE versions > 1) AS revised_bars,
                  min(bar_date) AS first_date, max(bar_date) AS last_date
           FROM dates GROUP BY ticker) x USING (ticker)
"""


def reconcile(fetches: DataFrame, landed: DataFrame) -> DataFrame:
    """Every download in the manifest or the landed rows, checked against each other.

    Landed rows are first collapsed per download and distinct row, so
    repeated landings are counted without holding them; the manifest joins
    by ``fetch_id`` (one row per download on each side).
    """
    copies = landed.groupBy(*landed.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_fetch = copies.groupBy("fetch_id").agg(
        F.first("ticker").alias("landed_ticker"),
        F.sum("copies").alias("landed_rows"),
        F.countDistinct("bar_date").alias("distinct_dates"),
        (F.max("copies") > 1).alias("landed_twice"),
    )
    dates = copies.select("fetch_id", "bar_date").distinct()
    man = fetches.select("fetch_id", "ticker", "status", "rows_reported", "window_start", "window_end")
    outside = (
        dates.join(man.select("fetch_id", "window_start", "window_end"), "fetch_id")
        .groupBy("fetch_id")
        .agg(
            F.count(
                F.when((F.col("bar_date") < F.col("window_start")) | (F.col("bar_date") >= F.col("window_end")), 1)
            ).alias("outside_window")
        )
    )
    out = man.join(per_fetch, "fetch_id", "full").join(outside, "fetch_id", "left")
    in_manifest = F.col("window_start").isNotNull()
    return out.select(
        "fetch_id",
        F.coalesce("ticker", "landed_ticker").alias("ticker"),
        "status",
        "rows_reported",
        F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
        F.coalesce("distinct_dates", F.lit(0)).cast("bigint").alias("distinct_dates"),
        F.when(in_manifest, F.coalesce("outside_window", F.lit(0))).cast("bigint").alias("outside_window"),
        in_manifest.alias("in_manifest"),
        F.coalesce("landed_twice", F.lit(False)).alias("landed_twice"),
    )


def reconcile_fetch_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Downloads checked against the manifest: missing manifests, failed or partial downloads, repeats."""
    return reconcile(tables.bar_fetches(spark, root), tables.bars_landed(spark, root))


RECONCILE_FETCH_MANIFEST_SQL = """
WITH c AS (
  SELECT fetch_id, ticker, bar_date, open, high, low, close, adj_close, volume, fetched_at, count(*) AS copies
  FROM bars_landed GROUP BY ALL
), l AS (
  SELECT fetch_id, any_value(ticker) AS landed_ticker, sum(copies) AS landed_rows,
         count(DISTINCT bar_date) AS distinct_dates, max(copies) > 1 AS landed_twice
  FROM c GROUP BY fetch_id
), o AS (
  SELECT d.fetch_id, count(*) FILTER (WHERE d.bar_date < f.window_start OR d.bar_date >= f.window_end) AS outside_window
  FROM (SELECT DISTINCT fetch_id, bar_date FROM c) d JOIN bar_fetches f USING (fetch_id) GROUP BY d.fetch_id
)
SELECT coalesce(f.fetch_id, l.fetch_id) AS fetch_id, coalesce(f.ticker, l.landed_ticker) AS ticker, f.status,
       f.rows_reported, CAST(coalesce(l.landed_rows, 0) AS BIGINT) AS landed_rows,
       coalesce(l.distinct_dates, 0) AS distinct_dates,
       CASE WHEN f.fetch_id IS NOT NULL THEN coalesce(o.outside_window, 0) END AS outside_window,
       f.fetch_id IS NOT NULL AS in_manifest, coalesce(l.landed_twice, false) AS landed_twice
FROM bar_fetches f FULL JOIN l ON l.fetch_id = f.fetch_id
LEFT JOIN o ON o.fetch_id = coalesce(f.fetch_id, l.fetch_id)
"""
