"""Checks of the stored history: bars of two sources side by side, and holes with what could fill them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators.bars import resample_ohlcv
from barflow.operators.series import chunk_series, over_series
from barflow.sources.candles import LATEST_CANDLES_SQL, latest_candles
from barflow.sources.exchange import DECODE_KLINES_SQL, decode_klines

MINUTE_MS = 60_000
DAY_MS = 86_400_000
BAR_VALUES = ["open", "high", "low", "close", "volume"]


def disagreeing_bars(minute_candles: DataFrame, stored_candles: DataFrame, bar_sec: int = 900,
                     tolerance: float = 0.0001) -> DataFrame:
    """Bars that both sources have but with different values, and the names of those values.

    Values differ if only one is null, or by more than ``tolerance`` times the
    larger absolute value.  ``minutes`` tells how many candles the resampled
    bar stands on, so that bars with gaps can be told from wrong prices.
    """
    resampled = resample_ohlcv(latest_candles(minute_candles), bar_sec, with_candles=True)
    resampled = resampled.select("symbol", "ts", F.col("candles").cast("int").alias("minutes"),
                                 *[F.col(v).alias(f"{v}_1m") for v in BAR_VALUES])
    stored = latest_candles(stored_candles).select(
        "symbol", F.timestamp_millis("timestamp").alias("ts"), *[F.col(v).alias(f"{v}_15m") for v in BAR_VALUES])

    def differs(value: str):
        a, b = F.col(f"{value}_1m"), F.col(f"{value}_15m")
        apart = F.abs(a - b) > F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
        return F.when((a.isNull() != b.isNull()) | apart, value)

    compared = resampled.join(stored, ["symbol", "ts"]).withColumn(
        "differs", F.array_compact(F.array(*[differs(v) for v in BAR_VALUES])))
    return compared.where(F.size("differs") > 0).select(
        "symbol", "ts", "minutes", "differs", *[f"{v}_{side}" for v in BAR_VALUES for side in ("1m", "15m")])


def candle_gaps(candles: DataFrame, pages: DataFrame) -> DataFrame:
    """Runs of missing minutes between a symbol's first and last candle, and how many the stored pages hold.

    Page minutes meet gaps by symbol and day, where there are at most 1,440 of
    either, so neither a long gap nor a busy symbol makes a large group.
    """
    minute = F.col("timestamp") - F.pmod("timestamp", F.lit(MINUTE_MS))
    minutes = candles.select("symbol", F.timestamp_millis(minute).alias("ts")).distinct()
    following = over_series(minutes, lambda df: df.withColumn("next_ts", F.lead("ts").over(chunk_series())),
                            before=0, after=1, bar_sec=60)
    gaps = following.select(
        "symbol", (F.unix_millis("ts") + MINUTE_MS).alias("low"), (F.unix_millis("next_ts") - MINUTE_MS).alias("high")
    ).where("low <= high")

    held = decode_klines(pages).where("market = 'spot' and interval = '1m'").select(
        "symbol", F.unix_millis("open_time").alias("held")).where(F.col("held") % MINUTE_MS == 0).distinct()
    day = F.floor(F.col("held") / DAY_MS)
    days = F.sequence(F.floor(F.col("low") / DAY_MS), F.floor(F.col("high") / DAY_MS))
    found = gaps.withColumn("day", F.explode(days)).join(held.withColumn("day", day), ["symbol", "day"]).where(
        "held between low and high").groupBy("symbol", "low").agg(F.count(F.lit(1)).alias("recoverable"))
    return gaps.join(found, ["symbol", "low"], "left").select(
        "symbol", F.timestamp_millis("low").alias("gap_start"), F.timestamp_millis("high").alias("gap_end"),
        ((F.col("high") - F.col("low")) / MINUTE_MS + 1).cast("bigint").alias("missing"),
        F.coalesce("recoverable", F.lit(0)).cast("bigint").alias("recoverable"))


# Reference SQL (DuckDB).
_DIFFERS_SQL = ", ".join(
    f"CASE WHEN (a.{v} IS NULL) <> (b.{v} IS NULL) OR abs(a.{v} - b.{v}) > 0.0001 * greatest(abs(a.{v}), abs(b.{v})) THEN '{v}' END"
    for v in BAR_VALUES)
_BOTH_SQL = ", ".join(f"a.{v} AS {v}_1m, b.{v} AS {v}_15m" for v in BAR_VALUES)
DISAGREEING_BARS_SQL = f"""
WITH a AS (
    SELECT symbol, "timestamp" - "timestamp" % 900000 AS t, count(*) AS minutes, arg_min(open, "timestamp") AS open,
           max(high) AS high, min(low) AS low, arg_max(close, "timestamp") AS close, sum(volume) AS volume
    FROM ({LATEST_CANDLES_SQL}) m GROUP BY ALL),
b AS ({LATEST_CANDLES_SQL.replace("candles_1m", "candles_15m")}),
c AS (
    SELECT a.symbol, epoch_ms(a.t) AS ts, CAST(minutes AS INTEGER) AS minutes,
           list_filter([{_DIFFERS_SQL}], lambda x: x IS NOT NULL) AS differs, {_BOTH_SQL}
    FROM a JOIN b ON a.symbol = b.symbol AND a.t = b."timestamp")
SELECT * FROM c WHERE len(differs) > 0
"""

CANDLE_GAPS_SQL = f"""
WITH m AS (SELECT DISTINCT symbol, "timestamp" - "timestamp" % 60000 AS t FROM candles_1m),
g AS (SELECT symbol, t + 60000 AS low, lead(t) OVER (PARTITION BY symbol ORDER BY t) - 60000 AS high FROM m),
p AS (SELECT DISTINCT symbol, epoch_ms(open_time) AS held FROM ({DECODE_KLINES_SQL}) k
      WHERE market = 'spot' AND interval = '1m' AND epoch_ms(open_time) % 60000 = 0)
SELECT g.symbol, epoch_ms(low) AS gap_start, epoch_ms(high) AS gap_end, (high - low) // 60000 + 1 AS missing,
       count(held) AS recoverable
FROM g LEFT JOIN p ON p.symbol = g.symbol AND held BETWEEN low AND high
WHERE low <= high GROUP BY g.symbol, low, high
"""
