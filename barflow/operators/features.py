"""The eleven model features of each bar, over each symbol's rows in time order.

All frames count rows, not elapsed time, and a rolling value is null unless
its frame holds the full count of non-null inputs.  Horizons scale with the
bar width: ``nX = max(seconds(X) // bar_sec, 1)``.  Division by zero gives
null (``try_divide``), never an error or infinity.

All frames are one window spec over each symbol's series cut into bounded
chunks (:mod:`barflow.operators.series`), padded with as many earlier rows as
the longest lookback needs, so even a symbol holding most of the table is
spread over many tasks.  The volatility and RSI layers read ``ret_5m`` and add
a second window pass over the same sorted chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow import FEATURE_NAMES
from barflow.functions import horizon_rows, safe_div
from barflow.operators.bars import BARS_300_SQL
from barflow.operators.series import chunk_series, over_series


def series():
    """Each symbol's rows in time order, within one chunk of its series."""
    return chunk_series()


def _last(n: int):
    return series().rowsBetween(-(int(n) - 1), 0)


def full_mean(col: str, n: int) -> Column:
    """Mean of the last ``n`` rows, null unless all ``n`` are non-null."""
    frame = _last(n)
    return F.when(F.count(col).over(frame) == n, F.avg(col).over(frame))


def full_stddev(col: str, n: int) -> Column:
    """Sample deviation of the last ``n`` rows, null unless all ``n`` are non-null."""
    frame = _last(n)
    return F.when(F.count(col).over(frame) == n, F.stddev_samp(col).over(frame))


def lag_return(n: int) -> Column:
    """``close / close n rows earlier - 1``; null without such a row or for a zero close."""
    return safe_div(F.col("close"), F.lag("close", n).over(series())) - F.lit(1.0)


def horizons(bar_sec: int) -> dict[str, int]:
    return {
        "n5m": horizon_rows(300, bar_sec),
        "n1h": horizon_rows(3600, bar_sec),
        "n4h": horizon_rows(14400, bar_sec),
        "n24h": horizon_rows(86400, bar_sec),
    }


def lookback(bar_sec: int) -> int:
    """Rows before a bar that any of the eleven features reads."""
    h = horizons(bar_sec)
    return max(h["n24h"], h["n4h"] + h["n5m"], h["n1h"] + h["n5m"], 14 + h["n5m"])


def lagged_returns(bars: DataFrame, bar_sec: int = 300) -> DataFrame:
    h = horizons(bar_sec)
    return over_series(bars, lambda df: df.withColumns(
        {
            "ret_5m": lag_return(h["n5m"]),
            "ret_1h": lag_return(h["n1h"]),
            "ret_4h": lag_return(h["n4h"]),
            "ret_24h": lag_return(h["n24h"]),
        }
    ), before=h["n24h"], bar_sec=bar_sec)


def price_structure(bars: DataFrame) -> DataFrame:
    """Midpoint offset from close (not a range) and open-to-close return."""
    return bars.withColumns(
        {
            "hl_spread": safe_div((F.col("high") + F.col("low")) / F.lit(2.0), F.col("close")) - F.lit(1.0),
            "bar_return": safe_div(F.col("close"), F.col("open")) - F.lit(1.0),
        }
    )


def volume_spike(bars: DataFrame, bar_sec: int = 300) -> DataFrame:
    n1h = horizons(bar_sec)["n1h"]
    return over_series(bars, lambda df: df.withColumn("vol_spike", safe_div(F.col("volume"), full_mean("volume", n1h))),
                       before=n1h, bar_sec=bar_sec)


def sma_distance(bars: DataFrame) -> DataFrame:
    return over_series(bars, lambda df: df.withColumn("sma_distance", safe_div(F.col("close"), full_mean("close", 14)) - F.lit(1.0)),
                       before=14)


def _with_ret_5m(bars: DataFrame, bar_sec: int) -> DataFrame:
    if "ret_5m" in bars.columns:
        return bars
    return bars.withColumn("ret_5m", lag_return(horizons(bar_sec)["n5m"]))


def rolling_volatility(bars: DataFrame, bar_sec: int = 300) -> DataFrame:
    h = horizons(bar_sec)

    def build(df: DataFrame) -> DataFrame:
        return _with_ret_5m(df, bar_sec).withColumns(
            {"volatility_1h": full_stddev("ret_5m", h["n1h"]), "volatility_4h": full_stddev("ret_5m", h["n4h"])}
        )

    return over_series(bars, build, before=max(h["n1h"], h["n4h"]) + h["n5m"], bar_sec=bar_sec)


def rsi14(bars: DataFrame, bar_sec: int = 300) -> DataFrame:
    """RSI from simple 14-row means; a null return counts as 0, a flat series gives 0."""
    return over_series(bars, lambda df: _with_ret_5m(df, bar_sec).withColumn("rsi14", _rsi()),
                       before=14 + horizons(bar_sec)["n5m"], bar_sec=bar_sec)


def _rsi():
    r = F.coalesce(F.col("ret_5m"), F.lit(0.0))
    frame = _last(14)
    gain = F.avg(F.greatest(r, F.lit(0.0))).over(frame)
    loss = F.avg(F.greatest(-r, F.lit(0.0))).over(frame)
    rsi = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / (loss + F.lit(1e-10)))
    return F.when(F.count(F.lit(1)).over(frame) == 14, rsi)


def _feature_columns(bars: DataFrame, bar_sec: int) -> DataFrame:
    """All eleven features over chunked rows (chunk columns are kept)."""
    h = horizons(bar_sec)
    base = bars.select(
        "_chunk",
        "_core",
        "symbol",
        "ts",
        "open",
        "high",
        "low",
        "close",
        "volume",
        lag_return(h["n5m"]).alias("ret_5m"),
        lag_return(h["n1h"]).alias("ret_1h"),
        lag_return(h["n4h"]).alias("ret_4h"),
        lag_return(h["n24h"]).alias("ret_24h"),
        safe_div(F.col("volume"), full_mean("volume", h["n1h"])).alias("vol_spike"),
        (safe_div((F.col("high") + F.col("low")) / F.lit(2.0), F.col("close")) - F.lit(1.0)).alias("hl_spread"),
        (safe_div(F.col("close"), F.col("open")) - F.lit(1.0)).alias("bar_return"),
        (safe_div(F.col("close"), full_mean("close", 14)) - F.lit(1.0)).alias("sma_distance"),
    )
    out = base.withColumns(
        {
            "volatility_1h": full_stddev("ret_5m", h["n1h"]),
            "volatility_4h": full_stddev("ret_5m", h["n4h"]),
            "rsi14": _rsi(),
        }
    )
    return out.select("_chunk", "_core", "symbol", "ts", "open", "high", "low", "close", "volume", *FEATURE_NAMES)


def build_features(bars: DataFrame, bar_sec: int = 300) -> DataFrame:
    """Bars plus all eleven features in model order; every bar is kept."""
    return over_series(bars, lambda df: _feature_columns(df, bar_sec), before=lookback(bar_sec), bar_sec=bar_sec)


def labelled_features(bars: DataFrame, bar_sec: int = 300, threshold: float = 0.005) -> DataFrame:
    """Features plus the forward ``target`` from one chunking pass (see ``labels.forward_label``)."""
    from barflow.operators.labels import label_column

    n1h = horizons(bar_sec)["n1h"]

    def build(df: DataFrame) -> DataFrame:
        feats = _feature_columns(df, bar_sec)
        return feats.withColumn("target", label_column(bar_sec, threshold))

    return over_series(bars, build, before=lookback(bar_sec), after=n1h, bar_sec=bar_sec)


def complete_rows(features: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Rows whose features (and ``extra`` columns) are all non-null and finite."""
    cond = F.lit(True)
    for c in FEATURE_NAMES:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf")))
    for c in extra or []:
        cond = cond & F.col(c).isNotNull()
    return features.where(cond)


# Reference SQL (DuckDB): the eleven features of 300-second bars
# (horizons 1, 12, 48 and 288 rows; 14-row SMA and RSI).
FEATURES_300_SQL = f"""
SELECT symbol, ts, open, high, low, close, volume, ret_5m, ret_1h, ret_4h, ret_24h,
       CASE WHEN count(volume) OVER w12 = 12 THEN volume / nullif(avg(volume) OVER w12, 0) END AS vol_spike,
       CASE WHEN count(ret_5m) OVER w12 = 12 THEN stddev_samp(ret_5m) OVER w12 END AS volatility_1h,
       CASE WHEN count(ret_5m) OVER w48 = 48 THEN stddev_samp(ret_5m) OVER w48 END AS volatility_4h,
       (high + low) / 2 / nullif(close, 0) - 1 AS hl_spread,
       close / nullif(open, 0) - 1 AS bar_return,
       CASE WHEN count(close) OVER w14 = 14 THEN close / nullif(avg(close) OVER w14, 0) - 1 END AS sma_distance,
       CASE WHEN count(*) OVER w14 = 14 THEN
            100 - 100 / (1 + avg(greatest(coalesce(ret_5m, 0), 0)) OVER w14
                         / (avg(greatest(-coalesce(ret_5m, 0), 0)) OVER w14 + 1e-10)) END AS rsi14
FROM (SELECT *,
             close / nullif(lag(close, 1) OVER s, 0) - 1 AS ret_5m,
             close / nullif(lag(close, 12) OVER s, 0) - 1 AS ret_1h,
             close / nullif(lag(close, 48) OVER s, 0) - 1 AS ret_4h,
             close / nullif(lag(close, 288) OVER s, 0) - 1 AS ret_24h
      FROM ({BARS_300_SQL}) b
      WINDOW s AS (PARTITION BY symbol ORDER BY ts)) r
WINDOW w12 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
       w14 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
       w48 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 47 PRECEDING AND CURRENT ROW)
"""

LAGGED_RETURNS_SQL = f"SELECT symbol, ts, ret_5m, ret_1h, ret_4h, ret_24h FROM ({FEATURES_300_SQL}) f"
VOLUME_SPIKE_SQL = f"SELECT symbol, ts, vol_spike FROM ({FEATURES_300_SQL}) f"
ROLLING_VOLATILITY_SQL = f"SELECT symbol, ts, volatility_1h, volatility_4h FROM ({FEATURES_300_SQL}) f"
SMA_DISTANCE_SQL = f"SELECT symbol, ts, sma_distance FROM ({FEATURES_300_SQL}) f"
RSI14_SQL = f"SELECT symbol, ts, rsi14 FROM ({FEATURES_300_SQL}) f"
PRICE_STRUCTURE_SQL = f"SELECT symbol, ts, hl_spread, bar_return FROM ({FEATURES_300_SQL}) f"
