"""Candle store: the latest-arriving row per key, validation, profiles.

Exchanges deliver the same ``(symbol, timestamp)`` candle several times:
exact re-deliveries, and partial candles fetched before the minute closed
that a later fetch supersedes.  The store keeps one row per key: the
greatest ``created_at``; among equal arrivals the greatest volume (nulls
last), then the greatest close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CANDLE_COLUMNS = ["symbol", "timestamp", "open", "high", "low", "close", "volume", "created_at"]

# Winner order among rows of one key, most important first.  A struct
# compares field by field and a null field sorts lowest, so ``max`` gives
# "greatest created_at, then greatest volume with nulls last, then greatest close".
_WINNER_ORDER = ["created_at", "volume", "close", "open", "high", "low"]


def latest_candles(candles: DataFrame) -> DataFrame:
    """One row per ``(symbol, timestamp)``: the latest arrival wins.

    A grouped ``max`` over a struct keeps the plan an aggregate with a
    map-side partial step, so the many repeats of a re-fetched hot symbol
    collapse before the shuffle instead of piling into one task.
    """
    winner = F.max(F.struct(*[F.col(c) for c in _WINNER_ORDER])).alias("w")
    return candles.groupBy("symbol", "timestamp").agg(winner).select(
        "symbol",
        "timestamp",
        F.col("w.open").alias("open"),
        F.col("w.high").alias("high"),
        F.col("w.low").alias("low"),
        F.col("w.close").alias("close"),
        F.col("w.volume").alias("volume"),
        F.col("w.created_at").alias("created_at"),
    )


def validate_candles(candles: DataFrame) -> DataFrame:
    """Every input row with a rejection ``reason`` (null when accepted).

    The first matching rule wins: null price, null volume, bad range
    (high below low or a price at or below zero), negative volume.
    """
    price_null = F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull() | F.col("close").isNull()
    bad_range = (F.col("high") < F.col("low")) | (F.least("open", "high", "low", "close") <= 0)
    reason = (
        F.when(price_null, "null_price")
        .when(F.col("volume").isNull(), "null_volume")
        .when(bad_range, "bad_range")
        .when(F.col("volume") < 0, "negative_volume")
    )
    return candles.select(*CANDLE_COLUMNS, reason.alias("reason"))


# Reference SQL (DuckDB): one row per key of candles_1m, latest arrival winning.
LATEST_CANDLES_SQL = """
SELECT symbol, "timestamp", open, high, low, close, volume, created_at
FROM candles_1m
QUALIFY row_number() OVER (
    PARTITION BY symbol, "timestamp"
    ORDER BY created_at DESC, volume DESC NULLS LAST, close DESC, open DESC, high DESC, low DESC) = 1
"""

# Reference SQL (DuckDB): every stored row with its rejection reason.
VALIDATE_CANDLES_SQL = """
SELECT symbol, "timestamp", open, high, low, close, volume, created_at,
       CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price'
            WHEN volume IS NULL THEN 'null_volume'
            WHEN high < low OR least(open, high, low, close) <= 0 THEN 'bad_range'
            WHEN volume < 0 THEN 'negative_volume' END AS reason
FROM candles_1m
"""
