"""What a candle store holds per symbol and UTC date, kept current by its upserts.

Counts, extents and the newest bar of a symbol follow from one small row per
day.  An upsert recomputes the rows of the dates it touches from their merged
candles, so late and repeated candles count right, and nobody has to scan the
store to learn how complete or how fresh it is.  Every upsert into a store with
a summary must name the summary; ``ensure_days`` builds a missing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.sources.sinks import path_exists, read_parquet

DAY_SCHEMA = "symbol string, candles bigint, first_ms bigint, last_ms bigint, bars bigint, bar_ms bigint, close double, date date"


def summarise_days(candles: DataFrame, bar_sec: int = 300) -> DataFrame:
    """Per symbol and date: candles, first and last open time, bars, and start and close of the last bar.

    ``candles`` has one row per key, with its ``date``.  ``bar_sec`` must divide a day.
    """
    bar = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(int(bar_sec) * 1000))
    return candles.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("candles"), F.min("timestamp").alias("first_ms"), F.max("timestamp").alias("last_ms"),
        F.count_distinct(bar).alias("bars"), F.max(bar).alias("bar_ms"), F.max_by("close", "timestamp").alias("close"),
    ).select("symbol", "candles", "first_ms", "last_ms", "bars", "bar_ms", "close", "date")


def write_days(candles: DataFrame, days_path: str, bar_sec: int = 300) -> None:
    """Replaces the summary of the dates in ``candles``, which holds all candles of those dates."""
    (summarise_days(candles, bar_sec).repartition("date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(days_path))


def ensure_days(store: DataFrame, days_path: str, bar_sec: int = 300) -> None:
    """Summarises the whole store if that was never done."""
    if not path_exists(store.sparkSession, days_path):
        write_days(store, days_path, bar_sec)


def read_days(spark: SparkSession, days_path: str) -> DataFrame:
    return read_parquet(spark, days_path, DAY_SCHEMA)


def stored_extents(days: DataFrame) -> DataFrame:
    """``symbol, rows, lo, hi`` as ``universe.key_extents`` finds them in the candles."""
    return days.groupBy("symbol").agg(
        F.sum("candles").alias("rows"), F.min("first_ms").alias("lo"), F.max("last_ms").alias("hi"))


def stored_feeds(days: DataFrame) -> DataFrame:
    """``symbol, bars, latest_ts, close`` as ``universe.bar_feeds`` finds them in all bars."""
    return days.groupBy("symbol").agg(
        F.sum("bars").alias("bars"), F.timestamp_millis(F.max("bar_ms")).alias("latest_ts"), F.max_by("close", "bar_ms").alias("close"))
