"""Each job against its SQL form evaluated by DuckDB over the same tables."""

from __future__ import annotations

import pytest

import compare
from tickwise.plans import  indicators


@pytest.mark.parametrize(
    "job,sql",
    [("sma", "SMA_SQL"), ("ema", "EMA_SQL"), ("macd", "MACD_SQL"), ("rsi", "RSI_SQL"), ("atr", "ATR_SQL"),
     ("bollinger", "BOLLINGER_SQL"), ("stochastic", "STOCHASTIC_SQL"), ("ichimoku", "ICHIMOKU_SQL")],
)
def test_indicators_match_sql_at_larger_scale(spark, job, sql):
    root = compare.data_dir("sf0.01")
    compare.assert_same_rows(getattr(indicators, job)(spark, root), compare.duckdb_frame(root, getattr(indicators, sql)))
