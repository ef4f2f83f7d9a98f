"""Sets of candle keys as bitmaps: one bit for each minute of a symbol.

A stored key costs a bit instead of a row.  Tasks build bitmaps of what they
scan, and only these travel, so a keyed store can be asked "do you have this
minute?" without shuffling its keys.  A bitmap covers 32,768 minutes, about
three weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE_MS = 60_000
#: What names a bitmap; times off the full minute have bitmaps of their own.
SET_KEY = ["symbol", "_span", "_offset"]


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` with the bitmap each ``(symbol, timestamp)`` belongs to and its bit there."""
    minute = F.floor(F.col("timestamp") / MINUTE_MS)
    return rows.withColumns({
        "_span": F.bitmap_bucket_number(minute), "_offset": F.pmod(F.col("timestamp"), F.lit(MINUTE_MS)), "_bit": F.bitmap_bit_position(minute)})


def _holds(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    return F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1


def without_stored_keys(rows: DataFrame, store: DataFrame) -> DataFrame:
    """Rows whose ``(symbol, timestamp)`` no row of ``store`` has; rows with a null key stay.

    ``rows`` is read several times, so pass a stored table.  Of ``store``, only the
    time range of ``rows`` is scanned, and only symbols and spans that ``rows`` touches get bitmaps.
    """
    low, high = rows.agg(F.min("timestamp"), F.max("timestamp")).first()
    asked = _placed(rows)
    touched = asked.select(*SET_KEY).distinct()
    known = _placed(store.select("symbol", "timestamp").where(F.col("timestamp").between(low, high)))
    sets = known.join(touched, SET_KEY, "left_semi").groupBy(*SET_KEY).agg(F.bitmap_construct_agg("_bit").alias("_known"))
    found = asked.join(sets, SET_KEY, "left")
    return found.where(F.col("_known").isNull() | ~_holds(F.col("_known"), F.col("_bit"))).select(*rows.columns)
