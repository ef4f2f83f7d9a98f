"""Checks of live models: what became of their predictions, and how far their inputs have moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow import FEATURE_NAMES
from barflow.functions import count_below, safe_div
from barflow.operators.bars import BARS_300_SQL
from barflow.operators.features import FEATURES_300_SQL, complete_rows, horizons
from barflow.operators.frames import with_one_row
from barflow.operators.series import chunk_series, over_series
from barflow.sources.registry import PROBABILITY_SNAPSHOTS_SQL


def prediction_outcomes(predictions: DataFrame, bars: DataFrame, bar_sec: int = 300, max_age_hours: int = 3,
                        threshold: float = 0.005) -> DataFrame:
    """Each prediction (``snapshot_ts, symbol, proba``) with the return of the hour after its bar.

    Its bar is the symbol's latest one that had closed at the snapshot, if not
    older than ``max_age_hours``.  The few bar times that allows are looked up
    by key, which spares a range join.  Predictions without such a bar, or
    without a bar an hour later, stay with nulls.
    """
    ahead = horizons(bar_sec)["n1h"]
    later = over_series(bars.select("symbol", "ts", "close", F.lit(True).alias("found")),
                        lambda df: df.withColumn("later", F.lead("close", ahead).over(chunk_series())),
                        before=0, after=ahead, bar_sec=bar_sec)
    taken = F.unix_micros("snapshot_ts")
    width, reach = bar_sec * 1_000_000, max_age_hours * 3_600_000_000
    newest = F.floor(taken / width) * width - width
    steps = F.transform(F.sequence(F.lit(0), F.lit(reach // width)), lambda k: newest - k.cast("bigint") * width)
    asked = predictions.select("snapshot_ts", "symbol", "proba", F.explode(steps).alias("_at")).where(taken - F.col("_at") <= reach)
    met = asked.withColumn("ts", F.timestamp_micros("_at")).join(later, ["symbol", "ts"], "left")
    bar = F.when(F.col("found"), F.struct("ts", "close", "later"))
    found = met.groupBy("snapshot_ts", "symbol").agg(F.max("proba").alias("proba"), F.max(bar).alias("bar"))
    change = safe_div(F.col("bar.later"), F.col("bar.close")) - F.lit(1.0)
    return found.select("snapshot_ts", "symbol", "proba", F.col("bar.ts").alias("bar_ts"), change.alias("realised_return"),
                        (change > threshold).alias("actual_outcome"))


def feature_drift(features: DataFrame, latest: DataFrame, days: int = 7, bins: int = 256) -> DataFrame:
    """Per feature, the Kolmogorov-Smirnov distance between the last ``days`` days and all earlier rows.

    ``latest`` holds one row with the greatest bar time, ``latest_ts``.  Rows are
    first reduced to distinct values.  These are split into quantile bins, so
    that shares below a value need a running sum within its bin only.
    """
    rows = with_one_row(complete_rows(features), latest)
    recent = (F.col("ts") >= F.col("latest_ts") - F.make_dt_interval(F.lit(days))).cast("bigint")
    long = rows.select(recent.alias("recent"), F.explode(F.create_map(
        *[part for name in FEATURE_NAMES for part in (F.lit(name), F.col(name))])).alias("feature", "value"))
    values = long.groupBy("feature", "value").agg(
        F.sum(1 - F.col("recent")).alias("old"), F.sum("recent").alias("new"))

    def mean(side: str):
        return F.when(F.sum(side) > 0, F.sum(F.col("value") * F.col(side)) / F.sum(side))

    totals = values.groupBy("feature").agg(
        F.sum("old").alias("baseline_rows"), F.sum("new").alias("recent_rows"),
        mean("old").alias("baseline_mean"), mean("new").alias("recent_mean"),
        F.percentile_approx("value", [i / bins for i in range(1, bins)], 10_000).alias("bounds"))
    binned = values.join(F.broadcast(totals.select("feature", "bounds")), "feature").select(
        "feature", "value", "old", "new", count_below(F.col("bounds"), F.col("value"), bins - 1).alias("bin"))
    earlier = Window.partitionBy("feature").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    below = binned.groupBy("feature", "bin").agg(F.sum("old").alias("_old"), F.sum("new").alias("_new")).select(
        "feature", "bin", *[F.coalesce(F.sum(f"_{side}").over(earlier), F.lit(0)).alias(f"{side}_below") for side in ("old", "new")])
    upto = Window.partitionBy("feature", "bin").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = binned.select("feature", "bin", *[F.sum(side).over(upto).alias(side) for side in ("old", "new")])
    shares = running.join(F.broadcast(below), ["feature", "bin"]).join(F.broadcast(totals.drop("bounds")), "feature")
    gap = F.abs(safe_div(F.col("old") + F.col("old_below"), F.col("baseline_rows"))
                - safe_div(F.col("new") + F.col("new_below"), F.col("recent_rows")))
    distances = shares.groupBy("feature").agg(F.max(gap).alias("ks"))
    names = features.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, FEATURE_NAMES))).alias("feature"))
    return names.join(totals, "feature", "left").join(distances, "feature", "left").select(
        "feature", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("baseline_rows", "recent_rows")],
        "baseline_mean", "recent_mean", "ks")


# Reference SQL (DuckDB).
PREDICTION_OUTCOMES_SQL = f"""
WITH b AS (SELECT symbol, ts, close, lead(close, 12) OVER (PARTITION BY symbol ORDER BY ts) AS later FROM ({BARS_300_SQL}) x),
p AS (SELECT snapshot_ts, symbol, proba FROM ({PROBABILITY_SNAPSHOTS_SQL}) y),
j AS (SELECT p.*, b.ts AS bar_ts, later / nullif(close, 0) - 1 AS realised_return
      FROM p LEFT JOIN b ON b.symbol = p.symbol AND b.ts + INTERVAL 300 SECOND <= snapshot_ts AND snapshot_ts - b.ts <= INTERVAL 3 HOUR
      QUALIFY row_number() OVER (PARTITION BY snapshot_ts, p.symbol ORDER BY b.ts DESC NULLS LAST) = 1)
SELECT *, realised_return > 0.005 AS actual_outcome FROM j
"""

FEATURE_DRIFT_SQL = f"""
WITH f AS (SELECT *, ts >= max(ts) OVER () - INTERVAL 7 DAY AS recent FROM ({FEATURES_300_SQL}) x),
v AS (SELECT feature, value, recent
      FROM (SELECT recent, {", ".join(FEATURE_NAMES)} FROM f WHERE {" AND ".join(f"isfinite({c})" for c in FEATURE_NAMES)})
      UNPIVOT (value FOR feature IN ({", ".join(FEATURE_NAMES)}))),
s AS (SELECT *, count(*) FILTER (NOT recent) OVER w AS old, count(*) FILTER (recent) OVER w AS new,
             count(*) FILTER (NOT recent) OVER (PARTITION BY feature) AS olds, count(*) FILTER (recent) OVER (PARTITION BY feature) AS news
      FROM v WINDOW w AS (PARTITION BY feature ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
n AS (SELECT unnest({FEATURE_NAMES!r}) AS feature)
SELECT n.feature, count(*) FILTER (NOT recent) AS baseline_rows, count(*) FILTER (recent) AS recent_rows,
       avg(value) FILTER (NOT recent) AS baseline_mean, avg(value) FILTER (recent) AS recent_mean,
       max(abs(old / nullif(olds, 0) - new / nullif(news, 0))) AS ks
FROM n LEFT JOIN s ON n.feature = s.feature GROUP BY n.feature
"""
