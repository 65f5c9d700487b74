"""Declared schemas of the raw tables and the shared constants of the engine.

Every read in the library goes through these schemas, so a file with an
unexpected layout fails loudly instead of being silently re-inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

BARS_LANDED = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

BAR_FETCHES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("window_start", T.DateType()),
        T.StructField("window_end", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_reported", T.IntegerType()),
        T.StructField("file_path", T.StringType()),
    ]
)

INSTRUMENTS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

CSV_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

CSV_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)

MODEL_SCORES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        T.StructField("model", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("probability", T.ArrayType(T.DoubleType())),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

# Curated daily bars: one row per (ticker, bar_date), the newest valid version.
BAR_VALUES = ["open", "high", "low", "close", "adj_close", "volume"]
CURATED_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Class codes of the trading signal, and their display names.
HOLD, SELL, BUY = 0, 1, 2
CLASS_NAMES = {HOLD: "Hold", SELL: "Sell", BUY: "Buy"}
CLASSES = (HOLD, SELL, BUY)

# The five base classifiers and the soft-vote ensemble, in tie-break order.
BASE_MODELS = ["random_forest", "decision_tree", "boosted_trees", "knn", "adaboost"]
ENSEMBLE = "ensemble"
ALL_MODELS = BASE_MODELS + [ENSEMBLE]

# The 24 model features, in the order the feature vector holds them.
FEATURES = [
    "rsi",
    "macd",
    "macd_signal",
    "macd_histogram",
    "sma_20",
    "sma_50",
    "ema_12",
    "ema_26",
    "stoch_k",
    "stoch_d",
    "bb_upper",
    "bb_middle",
    "bb_lower",
    "bb_width",
    "bb_percent",
    "ichimoku_tenkan",
    "ichimoku_kijun",
    "ichimoku_senkou_a",
    "ichimoku_senkou_b",
    "stddev",
    "volume_ratio",
    "atr",
    "high_low_ratio",
    "close_open_ratio",
]

# Columns of the indicator table after the key and the five bar values.
INDICATOR_COLUMNS = [
    "highest_price_period",
    "lowest_price_period",
    "price_range",
    "typical_price",
    "rsi",
    "macd",
    "macd_signal",
    "macd_histogram",
    "sma_20",
    "sma_50",
    "ema_12",
    "ema_26",
    "stoch_k",
    "stoch_d",
    "bb_upper",
    "bb_middle",
    "bb_lower",
    "bb_width",
    "bb_percent",
    "ichimoku_tenkan",
    "ichimoku_kijun",
    "ichimoku_senkou_a",
    "ichimoku_senkou_b",
    "stddev",
    "volume_sma",
    "volume_ratio",
    "daily_return",
    "daily_change_percent",
    "atr",
    "high_low_ratio",
    "close_open_ratio",
]
