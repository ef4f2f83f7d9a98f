"""Inputs shared by the jobs: bars from the candle store and default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators.bars import bars_from_raw
from barflow.sources.tables import Tables


def candle_bars(tables: Tables, bar_sec: int = 300) -> DataFrame:
    """Bars of ``candles_1m`` after keeping the latest arrival of each key."""
    return bars_from_raw(tables.candles_1m, bar_sec)


def latest_version(scores: DataFrame) -> str | None:
    """Greatest model version present in a score table (a one-value aggregate)."""
    row = scores.agg(F.max("model_version").alias("v")).first()
    return row["v"] if row else None


def greatest_candle_time(candles: DataFrame):
    """Greatest candle open time (epoch ms) as a one-value aggregate, or None."""
    row = candles.agg(F.max("timestamp").alias("t")).first()
    return row["t"] if row else None
