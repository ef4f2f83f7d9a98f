"""Ranking within large groups, and the daily and live top-percentile selections.

A ``Window.partitionBy(date)`` would put every scored bar of a day into one
task, and the day grows with the number of symbols.  ``rank_in_groups``
instead sorts globally (range partitioning splits even one huge group over
many tasks), numbers rows inside each sorted partition, and adds the count
of the group's rows held by earlier partitions.  The offsets table has at
most one row per (partition, group) pair, i.e. fewer than partitions plus
groups, so broadcasting it is bounded.

The sorted, numbered rows are checkpointed to the shared checkpoint folder
before they are counted: the counts and the rows must see the very same
partitions, and a range shuffle planned twice (or recomputed after a lost
executor) may sample different boundaries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions import daily_keep_count, live_keep_count, utc_date
from barflow.session import shared_dir


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    conds = [left[c].eqNullSafe(right[c]) for c in cols]
    return reduce(lambda a, b: a & b, conds)


def rank_in_groups(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    rank_col: str = "rank",
    size_col: str | None = None,
) -> DataFrame:
    """Adds the 1-based position of each row in its group under ``order``.

    ``order`` must be a total order within a group (ties make positions
    arbitrary).  ``size_col`` optionally adds the group's row count.  The
    number of groups must stay moderate (dates, runs), not one per row.
    """
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    shared_dir(df.sparkSession)
    tagged = df.sort(*keys).withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_rid"), 33))
    per_part = tagged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")
    )
    g = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    before = g.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        *group_cols,
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(g).alias("_size"),
    )
    o = F.broadcast(offsets).alias("o")
    t = tagged.alias("t")
    on = _null_safe_on(t, o, ["_part", *group_cols])
    out = t.join(o, on, "inner").select(
        "t.*",
        (F.col("o._before") + (F.col("t._rid") - F.col("o._first")) + F.lit(1)).cast("long").alias(rank_col),
        F.col("o._size").alias("_size"),
    )
    cols = [c for c in df.columns] + [rank_col]
    if size_col:
        out = out.withColumnRenamed("_size", size_col)
        cols.append(size_col)
    return out.select(*cols)


def scored_bars(scores: DataFrame, bars: DataFrame, buckets: DataFrame, version: str) -> DataFrame:
    """Distinct scores of ``version`` that fall on a bar of a bucketed symbol.

    The bucket map is not hinted: Catalyst broadcasts it when its measured
    size is under the broadcast threshold and falls back to a shuffle join.
    """
    s = scores.where(F.col("model_version") == F.lit(version)).select("symbol", "ts", "proba").distinct()
    b = bars.select("symbol", "ts", "high", "low", "close")
    return (
        s.join(b, ["symbol", "ts"], "inner")
        .join(buckets.select("symbol", "bucket"), "symbol", "inner")
        .withColumn("date", utc_date(F.col("ts")))
    )


def daily_order() -> list[Column]:
    """Probability descending, then symbol, then time: a total order per day."""
    return [F.col("proba").desc(), F.col("symbol").asc(), F.col("ts").asc()]


def daily_ranks(scored: DataFrame) -> DataFrame:
    """Each scored bar's rank within its UTC day and the day's row count ``n``."""
    return rank_in_groups(scored, ["date"], daily_order(), "rank", "n")


def top_percentile_daily(scored: DataFrame, percentile: float = 97.0, min_proba: float = 0.20) -> DataFrame:
    """Backtest selection: rank the whole day, keep the top share, then threshold.

    The keep count is ``floor(n*((100-p)/100) + 0.999)``.  Ranking sees the
    whole day, later bars included (a known look-ahead of this selection).
    """
    ranked = daily_ranks(scored)
    return ranked.where(
        (F.col("rank") <= daily_keep_count(F.col("n"), percentile)) & (F.col("proba") >= F.lit(min_proba))
    )


def percentile_sweep(scored: DataFrame, percentiles=(97.0, 95.0, 90.0), min_proba: float = 0.20) -> DataFrame:
    """Daily selections for several percentiles from one ranking pass, stacked.

    Each ranked row is expanded only into the percentiles that keep it, so
    the sweep costs one sort however many percentiles are asked for.
    """
    ranked = daily_ranks(scored).where(F.col("proba") >= F.lit(min_proba))
    keeps = F.array(
        *[
            F.when(F.col("rank") <= daily_keep_count(F.col("n"), p), F.lit(float(p)))
            for p in percentiles
        ]
    )
    return ranked.withColumn("percentile", F.explode(F.array_compact(keeps)))


def top_percentile_live(candidates: DataFrame, percentile: float = 99.0, min_proba: float = 0.25,
                        order: list[Column] | None = None) -> DataFrame:
    """Live selection: threshold first, then keep ``max(1, int(n*(100-p)/100))``."""
    above = candidates.where(F.col("proba") >= F.lit(min_proba))
    ranked = rank_in_groups(above, [], order or [F.col("proba").desc(), F.col("symbol").asc()], "rank", "n")
    return ranked.where(F.col("rank") <= live_keep_count(F.col("n"), percentile))
