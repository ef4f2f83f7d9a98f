"""Each symbol's rows in time order, split into bounded chunks for row windows.

A ``Window.partitionBy('symbol')`` sends all of a symbol's rows to one task,
so a symbol holding a third of the table would be sorted and scanned by a
single core.  Every row frame the library uses reaches a bounded number of
rows back (``before``) or ahead (``after``), so a symbol's series can be cut
into chunks, each padded with copies of the ``before`` rows preceding it and
the ``after`` rows following it.  A window over ``(symbol, chunk)`` then sees,
for every original (core) row, exactly the rows its frame would see over the
whole series; halo copies are dropped afterwards.

Chunks are spans of time, ``chunk_rows * bar_sec`` seconds long: with one
row per symbol and bar time, a chunk holds at most ``chunk_rows`` rows, and
no global sort is needed.  A small table of row counts per chunk gives each
chunk its first position in the series (so every row gets its ``pos``) and
names, per chunk, the neighbouring chunks its first and last rows must be
copied into.  Sparse series still come out exact: a halo may reach across any
number of small chunks.  The halo costs ``(before + after) / chunk_rows``
extra rows on dense series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per chunk: about half a year of 5-minute bars of one symbol.
CHUNK_ROWS = 50_000


def _chunk_index(bar_sec: int, chunk_rows: int | None):
    width_us = int(chunk_rows or CHUNK_ROWS) * int(bar_sec) * 1_000_000
    return F.floor(F.unix_micros(F.col("ts")) / F.lit(width_us)).cast("bigint")


def _chunk_table(counts: DataFrame, before: int, after: int) -> DataFrame:
    """Per (symbol, chunk): first position, series size and the neighbours its rows pad.

    ``_next`` lists the following chunks that start less than ``before``
    rows after this chunk's end; ``_prev`` the earlier chunks that end less
    than ``after`` rows before its start.  A non-empty chunk holds at least
    one row, so ``before`` (``after``) chunks always suffice.
    """
    order = Window.partitionBy("symbol").orderBy("_chunk")
    t = counts.select(
        "symbol", "_chunk", "_rows",
        F.coalesce(F.sum("_rows").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"),
        F.sum("_rows").over(Window.partitionBy("symbol")).alias("series_rows"),
    ).withColumn("_end", F.col("_start") + F.col("_rows"))
    bound = F.struct(F.col("_chunk").alias("c"), F.col("_start").alias("start"), F.col("_end").alias("end"))
    empty = F.array().cast("array<struct<c:bigint,start:bigint,end:bigint>>")
    nxt = F.collect_list(bound).over(order.rowsBetween(1, max(int(before), 1))) if before else empty
    prv = F.collect_list(bound).over(order.rowsBetween(-max(int(after), 1), -1)) if after else empty
    return t.select(
        "symbol", "_chunk", "_start", "series_rows",
        F.filter(nxt, lambda n: n["start"] < F.col("_end") + F.lit(int(before))).alias("_next"),
        F.filter(prv, lambda n: n["end"] + F.lit(int(after)) > F.col("_start")).alias("_prev"),
    )


def _numbered_chunks(rows: DataFrame, before: int, after: int, bar_sec: int, chunk_rows: int | None) -> DataFrame:
    """Rows ranked inside their chunk; the chunk sizes read off the same ranked rows.

    The counts come from the ranked rows themselves, so the plan shuffles the
    rows once for the ranking and reuses that exchange for the chunk table
    instead of recomputing the input.
    """
    chunk = Window.partitionBy("symbol", "_chunk")
    ranked = rows.withColumn("_chunk", _chunk_index(bar_sec, chunk_rows)).withColumns(
        {"_rank": F.row_number().over(chunk.orderBy("ts")), "_rows": F.count(F.lit(1)).over(chunk)})
    counts = ranked.where(F.col("_rank") == 1).select("symbol", "_chunk", "_rows")
    joined = ranked.join(_chunk_table(counts, before, after), ["symbol", "_chunk"], "inner")
    return joined.withColumn("pos", (F.col("_start") + F.col("_rank") - F.lit(1)).cast("bigint")).drop(
        "_start", "_rank", "_rows")


def number_series(rows: DataFrame, bar_sec: int = 300, chunk_rows: int | None = None) -> DataFrame:
    """Adds ``pos`` (0-based place in the symbol's time order) and ``series_rows``.

    ``rows`` must hold at most one row per ``(symbol, ts)``; ``bar_sec`` is
    their spacing, which sizes the chunks the ranking runs in.
    """
    return _numbered_chunks(rows, 0, 0, bar_sec, chunk_rows).drop("_chunk", "_next", "_prev")


def chunked(rows: DataFrame, before: int, after: int = 0, chunk_rows: int | None = None,
            bar_sec: int = 300) -> DataFrame:
    """Rows with ``pos``, ``series_rows``, ``_chunk`` and ``_core``, plus halo copies.

    A row is copied into every following chunk that starts at most
    ``before`` rows after it, and every earlier chunk that ends at most
    ``after`` rows before it.  ``chunk_rows`` defaults to ``CHUNK_ROWS``.
    """
    df = _numbered_chunks(rows, before, after, bar_sec, chunk_rows)
    pos = F.col("pos")
    ahead = F.transform(F.filter("_next", lambda n: n["start"] <= pos + F.lit(int(before))),
                        lambda n: F.struct(n["c"].alias("c"), F.lit(False).alias("core")))
    behind = F.transform(F.filter("_prev", lambda n: n["end"] + F.lit(int(after)) > pos),
                         lambda n: F.struct(n["c"].alias("c"), F.lit(False).alias("core")))
    homes = F.concat(F.array(F.struct(F.col("_chunk").alias("c"), F.lit(True).alias("core"))), ahead, behind)
    return (
        df.withColumn("_home", F.explode(homes))
        .drop("_chunk", "_next", "_prev")
        .withColumn("_chunk", F.col("_home.c"))
        .withColumn("_core", F.col("_home.core"))
        .drop("_home")
    )


def chunk_series() -> Window:
    """Time order inside one chunk of one symbol (use on :func:`chunked` rows)."""
    return Window.partitionBy("symbol", "_chunk").orderBy("ts")


def core_rows(df: DataFrame) -> DataFrame:
    """Drops the halo copies and the chunk columns."""
    return df.where(F.col("_core")).drop("_chunk", "_core")


def over_series(rows: DataFrame, build, before: int, after: int = 0, chunk_rows: int | None = None,
                bar_sec: int = 300) -> DataFrame:
    """Applies ``build`` (which uses :func:`chunk_series` frames) to chunked rows; returns the core rows.

    The numbering columns are dropped again unless ``rows`` already had them.
    """
    source = rows.drop("pos", "series_rows")
    out = core_rows(build(chunked(source, before, after, chunk_rows, bar_sec)))
    extra = [c for c in ("pos", "series_rows") if c not in rows.columns]
    return out.drop(*extra)
