"""Scalar column functions: epochs, dates, guarded arithmetic, keep counts.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation and never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def horizon_rows(seconds: int, bar_sec: int) -> int:
    """Rows spanning ``seconds`` at ``bar_sec`` bars, at least one."""
    return max(int(seconds) // int(bar_sec), 1)


def epoch_ms_to_ts(col: Column) -> Column:
    """Epoch milliseconds to a UTC timestamp."""
    return F.timestamp_millis(col)


def mixed_epoch_to_ts(col: Column) -> Column:
    """Epoch values of mixed units: above 1e12 they are milliseconds, else seconds."""
    c = col.cast("bigint")
    return F.when(c > F.lit(1_000_000_000_000), F.timestamp_millis(c)).otherwise(F.timestamp_seconds(c))


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields null for a zero or null divisor instead of raising."""
    return F.try_divide(num, den)


def round_half_away(col: Column, digits: int) -> Column:
    """Round half away from zero (``round`` in Spark is HALF_UP on decimals)."""
    return F.round(col, digits)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight(ts: Column) -> Column:
    """UTC midnight that starts the day of ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(86_400)) * F.lit(86_400))


def live_keep_count(n: Column, percentile: float) -> Column:
    """Rows kept by live selection: ``max(1, int(n*(100-p)/100))``; none of none."""
    kept = F.floor(n.cast("double") * F.lit(100.0 - float(percentile)) / F.lit(100.0))
    return F.when(n > 0, F.greatest(F.lit(1), kept.cast("bigint"))).otherwise(F.lit(0).cast("bigint"))


def daily_keep_count(n: Column, percentile: float) -> Column:
    """Rows kept by daily selection: ``floor(n*((100-p)/100) + 0.999)`` in doubles.

    This is deliberately not ``ceil``: 100 rows at p93 keep 7.
    """
    share = (100.0 - float(percentile)) / 100.0
    return F.floor(n.cast("double") * F.lit(share) + F.lit(0.999)).cast("bigint")


def whole_json(body: Column, schema: str) -> Column:
    """``body`` parsed under ``schema``, or null unless all of it is one JSON value of that kind.

    ``from_json`` alone stops at the end of the first value and ignores what
    follows.  Here the text becomes one field of a larger object, so anything
    after the value breaks that object, hides its last field or adds a field to it.
    """
    wrapped = F.concat(F.lit('{"value":'), body, F.lit(',"complete":true}'))
    # With a mode given, both fields come from one parse instead of one each.
    parsed = F.from_json(wrapped, f"struct<value:{schema}, complete:boolean>", {"mode": "PERMISSIVE"})
    alone = F.json_object_keys(wrapped) == F.array(F.lit("value"), F.lit("complete"))
    return F.when(parsed["complete"] & alone, parsed["value"])


def count_below(bounds: Column, value: Column, size: int) -> Column:
    """How many of the ``size`` ascending ``bounds`` are smaller than ``value``; they are halved, not looked at one by one."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(size.bit_length()))])
    found = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(bounds, at + step - 1) < value, step).otherwise(0))
    return F.when(bounds.isNotNull(), found)
