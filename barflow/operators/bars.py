"""Epoch-aligned OHLCV bars from 1-minute candles.

A candle belongs to the bar that starts at ``floor(t / width) * width``.
Open and close come from the earliest and latest candle of the bar by
``min_by``/``max_by`` on the bare timestamp, which plans a hash aggregate and,
unlike ``first``/``last``, does not depend on row order after a shuffle.
Bars without candles are not created: there is no gap filling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.sources.candles import LATEST_CANDLES_SQL, latest_candles

BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume"]


def resample_ohlcv(candles: DataFrame, bar_sec: int = 300, with_candles: bool = False) -> DataFrame:
    """Aggregate one-row-per-key candles (epoch ms) into ``bar_sec`` bars, on request with their number of ``candles``.

    The aggregate shuffles on ``(symbol, bar)``, so one busy symbol still
    spreads over all partitions; partial aggregation runs before the shuffle.
    """
    width_ms = int(bar_sec) * 1000
    src = candles.select(
        "symbol",
        "timestamp",
        "open",
        "high",
        "low",
        "close",
        "volume",
        (F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(width_ms))).alias("bar_ms"),
    )
    columns = [*BAR_COLUMNS, "candles"] if with_candles else BAR_COLUMNS
    return src.groupBy("symbol", "bar_ms").agg(
        F.min_by("open", "timestamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("candles"),
    ).withColumn("ts", F.timestamp_millis("bar_ms")).select(*columns)


def bars_from_raw(raw_candles: DataFrame, bar_sec: int = 300) -> DataFrame:
    """Bars from raw stored candles: de-duplicate (latest arrival wins), then resample."""
    return resample_ohlcv(latest_candles(raw_candles), bar_sec)


# Reference SQL (DuckDB): 300-second bars of the latest-arrival candles.
BARS_300_SQL = f"""
SELECT symbol, epoch_ms(bar_ms) AS ts,
       arg_min(open, "timestamp") AS open, max(high) AS high, min(low) AS low,
       arg_max(close, "timestamp") AS close, sum(volume) AS volume
FROM (SELECT *, "timestamp" - ("timestamp" % 300000) AS bar_ms
      FROM ({LATEST_CANDLES_SQL}) latest) c
GROUP BY symbol, bar_ms
"""
