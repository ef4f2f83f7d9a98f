"""Symbol universe: bucket filters, missing symbols, feed status and extents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class EmptyUniverseError(ValueError):
    """No configured symbol matched the requested buckets."""


def filter_universe(buckets: DataFrame, chosen="all", check: bool = True) -> DataFrame:
    """Symbols of the chosen buckets (exact match) or every mapped symbol for ``'all'``.

    With ``check`` an empty universe raises instead of returning no rows.
    """
    df = buckets.select("symbol", "bucket")
    if chosen != "all":
        names = [chosen] if isinstance(chosen, str) else list(chosen)
        df = df.where(F.col("bucket").isin(names))
    if check and df.isEmpty():
        raise EmptyUniverseError(f"no symbol is mapped to buckets {chosen!r}")
    return df


def missing_symbols(buckets: DataFrame, candles: DataFrame) -> DataFrame:
    """Configured symbols without candles (``no_data``) and traded symbols without a bucket."""
    traded = candles.select("symbol").distinct()
    mapped = buckets.select("symbol").distinct()
    no_data = mapped.join(traded, "symbol", "left_anti").withColumn("problem", F.lit("no_data"))
    no_bucket = traded.join(mapped, "symbol", "left_anti").withColumn("problem", F.lit("no_bucket"))
    return no_data.unionByName(no_bucket)


def bar_feeds(bars: DataFrame) -> DataFrame:
    """Per symbol the number of bars, and the time and close of the latest one: ``symbol, bars, latest_ts, close``."""
    return bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), F.max("ts").alias("latest_ts"), F.max_by("close", "ts").alias("close"))


def classify_feeds(feeds: DataFrame, universe: DataFrame, now: Column, min_bars: int = 101,
                   max_age_hours: float = 3.0) -> DataFrame:
    """Per universe symbol: bar count, latest bar, age in hours and status, from its ``bar_feeds`` row.

    ``missing`` without bars, ``short`` under ``min_bars``, ``stale`` when the
    latest bar is older than ``max_age_hours`` (exactly that old is ok), else ``ok``.
    """
    age = (F.unix_micros(now) - F.unix_micros(F.col("latest_ts"))) / F.lit(3_600_000_000.0)
    out = universe.select("symbol").distinct().join(feeds, "symbol", "left").select(
        "symbol",
        F.coalesce(F.col("bars"), F.lit(0)).cast("bigint").alias("bars"),
        "latest_ts",
        age.alias("age_hours"),
    )
    status = (
        F.when(F.col("latest_ts").isNull(), "missing")
        .when(F.col("bars") < min_bars, "short")
        .when(F.col("age_hours") > F.lit(float(max_age_hours)), "stale")
        .otherwise("ok")
    )
    return out.withColumn("status", status)


def feed_status(bars: DataFrame, universe: DataFrame, now: Column, min_bars: int = 101,
                max_age_hours: float = 3.0) -> DataFrame:
    """``classify_feeds`` for the bars up to ``now``."""
    return classify_feeds(bar_feeds(bars.where(F.col("ts") <= now)), universe, now, min_bars, max_age_hours)


def key_extents(candles: DataFrame) -> DataFrame:
    """Per symbol the number of distinct candle times, the first and the last: ``symbol, rows, lo, hi``."""
    return candles.select("symbol", "timestamp").distinct().groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))


def universe_extents(extents: DataFrame, buckets: DataFrame) -> DataFrame:
    """First and last stored candle and distinct key count per configured or traded symbol, from ``key_extents`` rows."""
    universe = buckets.select("symbol").unionByName(extents.select("symbol")).distinct()
    return universe.join(extents, "symbol", "left").select(
        "symbol",
        F.timestamp_millis("lo").alias("first_ts"),
        F.timestamp_millis("hi").alias("last_ts"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("row_count"),
    )


def symbol_extent(candles: DataFrame, buckets: DataFrame) -> DataFrame:
    """``universe_extents`` of raw candles."""
    return universe_extents(key_extents(candles), buckets)


# Reference SQL (DuckDB).
MISSING_SYMBOLS_SQL = """
SELECT symbol, 'no_data' AS problem FROM (SELECT DISTINCT symbol FROM bucket_map)
WHERE symbol NOT IN (SELECT DISTINCT symbol FROM candles_1m)
UNION ALL
SELECT symbol, 'no_bucket' AS problem FROM (SELECT DISTINCT symbol FROM candles_1m)
WHERE symbol NOT IN (SELECT DISTINCT symbol FROM bucket_map)
"""

SYMBOL_EXTENT_SQL = """
WITH per AS (SELECT symbol, min("timestamp") AS lo, max("timestamp") AS hi, count(DISTINCT "timestamp") AS n
             FROM candles_1m GROUP BY symbol)
SELECT u.symbol, epoch_ms(p.lo) AS first_ts, epoch_ms(p.hi) AS last_ts, coalesce(p.n, 0) AS row_count
FROM (SELECT symbol FROM bucket_map UNION SELECT symbol FROM candles_1m) u LEFT JOIN per p USING (symbol)
"""

FILTER_UNIVERSE_SQL = "SELECT symbol, bucket FROM bucket_map"
