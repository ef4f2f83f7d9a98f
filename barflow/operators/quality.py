"""Data audits of the candle store: table profile and per-symbol coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions import round_half_away
from barflow.operators.universe import key_extents

MS_PER_DAY = 86_400_000.0


def table_profile(candles: DataFrame) -> DataFrame:
    """Rows as stored, exact distinct symbols, first/last time and span in days."""
    return candles.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("symbol").alias("distinct_symbols"),
        F.min("timestamp").alias("lo"),
        F.max("timestamp").alias("hi"),
    ).select(
        "total_rows",
        "distinct_symbols",
        F.timestamp_millis("lo").alias("first_ts"),
        F.timestamp_millis("hi").alias("last_ts"),
        ((F.col("hi") - F.col("lo")) / F.lit(MS_PER_DAY)).alias("span_days"),
    )


def audit_extents(extents: DataFrame, expected_bars: int = 259_200, min_rows: int = 10_000,
                  ready_rows: int = 500_000) -> DataFrame:
    """Per-symbol coverage of distinct keys against the expected bar count, plus a table row.

    ``extents`` are those of ``universe.key_extents``.  The table row has a null
    symbol and is aggregated from them, so the keys are de-duplicated only once.
    """
    def days():
        return round_half_away((F.col("hi") - F.col("lo")) / F.lit(MS_PER_DAY), 1)

    symbols = extents.select(
        "symbol",
        F.col("rows").cast("bigint").alias("rows"),
        F.timestamp_millis("lo").alias("first_ts"),
        F.timestamp_millis("hi").alias("last_ts"),
        days().alias("days_covered"),
        round_half_away(F.lit(100.0) * F.col("rows") / F.lit(float(expected_bars)), 2).alias("coverage_pct"),
        (F.col("rows") < min_rows).alias("insufficient"),
    )
    total = extents.agg(F.sum("rows").alias("rows"), F.min("lo").alias("lo"), F.max("hi").alias("hi")).where(
        F.col("rows").isNotNull()
    ).select(
        F.lit(None).cast("string").alias("symbol"),
        F.col("rows").cast("bigint").alias("rows"),
        F.timestamp_millis("lo").alias("first_ts"),
        F.timestamp_millis("hi").alias("last_ts"),
        days().alias("days_covered"),
        F.lit(None).cast("double").alias("coverage_pct"),
        (~(F.col("rows") > ready_rows)).alias("insufficient"),
    )
    return symbols.unionByName(total)


def coverage_audit(candles: DataFrame, **limits: int) -> DataFrame:
    """``audit_extents`` of raw candles."""
    return audit_extents(key_extents(candles), **limits)


# Reference SQL (DuckDB).
TABLE_PROFILE_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT symbol) AS distinct_symbols,
       epoch_ms(min("timestamp")) AS first_ts, epoch_ms(max("timestamp")) AS last_ts,
       (max("timestamp") - min("timestamp")) / 86400000.0 AS span_days
FROM candles_1m
"""

COVERAGE_AUDIT_SQL = """
WITH per AS (SELECT symbol, count(DISTINCT "timestamp") AS rows, min("timestamp") AS lo, max("timestamp") AS hi
             FROM candles_1m GROUP BY symbol)
SELECT symbol, rows, epoch_ms(lo) AS first_ts, epoch_ms(hi) AS last_ts,
       round((hi - lo) / 86400000.0, 1) AS days_covered, round(100.0 * rows / 259200.0, 2) AS coverage_pct,
       rows < 10000 AS insufficient
FROM per
UNION ALL
SELECT NULL, sum(rows), epoch_ms(min(lo)), epoch_ms(max(hi)), round((max(hi) - min(lo)) / 86400000.0, 1),
       NULL, NOT (sum(rows) > 500000)
FROM per
"""
