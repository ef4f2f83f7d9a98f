"""Training sets: labelled feature rows, their profile, time splits and folds.

Rows are the 300 s bars of the latest-arriving candles in the lookback
window (the time filter reaches the Parquet scan), the eleven features,
and the forward label; rows with any missing or non-finite value are
dropped.  Symbol and bar time stay on every row, so any split or score can
be traced back to its bar.

Splits in time order (first 80 percent, expanding folds) sort nothing: the row
where a part begins is found from counts per bar time (``operators.time_order``),
and every other row is compared with it.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import FEATURE_NAMES
from barflow.operators.bars import BAR_COLUMNS, BARS_300_SQL, bars_from_raw
from barflow.operators.features import FEATURES_300_SQL, complete_rows, labelled_features
from barflow.operators.time_order import TimeOrder
from barflow.plans.common import candle_bars, greatest_candle_time
from barflow.session import new_work_path
from barflow.sources.candles import LATEST_CANDLES_SQL, latest_candles
from barflow.sources.sinks import read_parquet, write_parquet
from barflow.sources.tables import Tables

MS_PER_DAY = 86_400_000
#: Up to so many kept rows stay where they are.  More are dealt out evenly, about so many to a task.
ROWS_PER_TASK = 100_000
TASKS_PER_CORE = 3


class LabelledRows:
    """Complete labelled feature rows of the lookback window."""

    def __init__(self, tables: Tables, days_back: int = 180, bar_sec: int = 300, candles: DataFrame | None = None):
        candles = candles if candles is not None else tables.candles_1m
        self.bar_sec = bar_sec
        self.end_ms = greatest_candle_time(candles)
        self.start_ms = (self.end_ms or 0) - int(days_back) * MS_PER_DAY
        recent = candles.where(F.col("timestamp") >= F.lit(self.start_ms))
        labelled = labelled_features(bars_from_raw(recent, bar_sec), bar_sec)
        self.rows = complete_rows(labelled, extra=["target"]).select("symbol", "ts", "close", *FEATURE_NAMES, "target")

    def persist(self) -> None:
        """Keeps the rows for jobs that read them often, such as fits; ``release`` frees them.

        Boosting runs several short jobs for each tree, and each waits for its fullest
        task.  Many rows are therefore dealt out evenly, to as many tasks as run at once.
        Few rows are only read in fewer tasks: which of them a tree samples depends on their place.
        """
        self._kept = self.rows.persist()
        count, cores = self._kept.count(), self._kept.sparkSession.sparkContext.defaultParallelism
        if count <= ROWS_PER_TASK:
            self.rows = self._kept.coalesce(TASKS_PER_CORE * cores)
            return
        built = self._kept
        self.rows = self._kept = built.repartition(cores * -(-count // (ROWS_PER_TASK * cores)), "symbol", "ts").persist()
        self._kept.count()
        built.unpersist()

    def release(self) -> None:
        self._kept.unpersist()

    def for_side_jobs(self, part: DataFrame, count: int, total: int) -> DataFrame:
        """``part``, ``count`` of the ``total`` kept rows, in as few tasks as it needs, for a fit that runs beside others.

        The other fits use the cores that such a fit leaves, and a short job costs more by its tasks than by their rows.
        If there are few rows in all, they stay where they are.
        """
        return part if total <= ROWS_PER_TASK else part.coalesce(max(1, -(-count // ROWS_PER_TASK)))

    def keys(self) -> DataFrame:
        """``symbol, ts`` of all rows, stored once in the shared folder."""
        spark = self.rows.sparkSession
        path = new_work_path(spark, "labelled-keys")
        write_parquet(self.rows.select("symbol", "ts"), path)
        return read_parquet(spark, path, "symbol string, ts timestamp")


def dataset_profile(data: LabelledRows) -> DataFrame:
    """Samples, positive rate, symbols with rows and the requested time range."""
    return data.rows.agg(
        F.count(F.lit(1)).alias("total_samples"),
        F.avg(F.col("target").cast("double")).alias("positive_rate"),
        F.count_distinct("symbol").alias("symbols_count"),
    ).select(
        "total_samples", "positive_rate", "symbols_count",
        F.timestamp_millis(F.lit(data.start_ms)).alias("range_start"),
        F.timestamp_millis(F.lit(data.end_ms)).alias("range_end"),
    )


def holdout_split(rows: DataFrame, frac: float = 0.8) -> DataFrame:
    """``train`` for the first ``int(frac*n)`` rows in time order, ``test`` for the rest.

    ``rows`` is read three times, so pass stored or persisted rows.
    """
    order = TimeOrder(rows)
    (boundary,) = order.places([int(order.count * frac)])
    return rows.withColumn("split", F.when(boundary.after(), "train").otherwise("test"))


class Folds:
    """Expanding folds: fold ``f`` tests on an equal block of rows and trains on every earlier row."""

    def __init__(self, rows: DataFrame, k: int = 5):
        order = TimeOrder(rows)
        size = order.count // (k + 1)
        self.starts = [order.count - (k - f) * size for f in range(k + 1)]
        self.train_rows, self.test_rows = self.starts[:-1], size
        bounds = [place.after() for place in order.places(self.starts)]
        self.train = bounds[:-1]
        self.test = [~low & high for low, high in pairwise(bounds)]


def walk_forward_folds(rows: DataFrame, k: int = 5) -> DataFrame:
    """Each row once for every fold it belongs to, with ``fold`` and its ``role`` there (``train`` or ``test``)."""
    folds = Folds(rows, k)
    roles = [F.when(train, F.struct(F.lit(f).alias("fold"), F.lit("train").alias("role")))
             .when(test, F.struct(F.lit(f).alias("fold"), F.lit("test").alias("role")))
             for f, (train, test) in enumerate(zip(folds.train, folds.test, strict=True))]
    return rows.withColumn("r", F.explode(F.array_compact(F.array(*roles)))).select("*", "r.fold", "r.role").drop("r")


def date_split_cutoff_ms(now_ms: int, split_days: int = 14) -> int:
    """UTC midnight of the day ``split_days`` before ``now``."""
    return ((int(now_ms) - int(split_days) * MS_PER_DAY) // MS_PER_DAY) * MS_PER_DAY


def split_by_date(tables: Tables, split_days: int = 14, now_ms: int | None = None, bar_sec: int = 300) -> DataFrame:
    """Each bar labelled ``train`` before the cutoff midnight, else ``holdout``."""
    now_ms = now_ms if now_ms is not None else greatest_candle_time(tables.candles_1m)
    cutoff = F.timestamp_millis(F.lit(date_split_cutoff_ms(now_ms, split_days)))
    bars = candle_bars(tables, bar_sec)
    return bars.withColumn("split", F.when(F.col("ts") < cutoff, "train").otherwise("holdout"))


def write_holdout(spark: SparkSession, tables: Tables, output_dir: str | None = None, split_days: int = 14) -> DataFrame:
    """Writes the holdout bars of ``split_by_date`` partitioned by symbol and returns what reading the folder gives.

    The cutoff is a midnight, where a bar begins, so only candles from then on are read.
    """
    out = output_dir or new_work_path(spark, "holdout")
    cutoff = date_split_cutoff_ms(greatest_candle_time(tables.candles_1m) or 0, split_days)
    holdout = bars_from_raw(tables.candles_1m.where(F.col("timestamp") >= F.lit(cutoff)), 300)
    write_parquet(holdout, out, partition_by=["symbol"])
    schema = "ts timestamp, open double, high double, low double, close double, volume double, symbol string"
    return spark.read.schema(schema).parquet(out).select(*BAR_COLUMNS)


def semi_join_training_universe(tables: Tables, buckets=("high", "ultra")) -> DataFrame:
    """Latest-arrival candles of symbols whose bucket is in ``buckets``; no column added."""
    chosen = tables.bucket_map.where(F.col("bucket").isin(list(buckets))).select("symbol")
    return latest_candles(tables.candles_1m).join(chosen, "symbol", "left_semi").drop("created_at")


# Reference SQL (DuckDB): complete labelled 300 s rows of the last 180 days.
_RECENT_CANDLES = (
    "(SELECT * FROM candles_1m WHERE \"timestamp\" >= "
    "(SELECT max(\"timestamp\") FROM candles_1m) - CAST(180 AS BIGINT) * 86400000) candles_1m"
)
LABELLED_ROWS_SQL = f"""
SELECT symbol, ts, close, ret_5m, ret_1h, ret_4h, ret_24h, vol_spike, volatility_1h, volatility_4h,
       hl_spread, bar_return, sma_distance, rsi14, target
FROM (SELECT *, lead(ret_1h, 12) OVER (PARTITION BY symbol ORDER BY ts) > 0.005 AS target
      FROM ({FEATURES_300_SQL.replace("FROM candles_1m", "FROM " + _RECENT_CANDLES)}) f) l
WHERE target IS NOT NULL
  AND isfinite(ret_5m) AND isfinite(ret_1h) AND isfinite(ret_4h) AND isfinite(ret_24h) AND isfinite(vol_spike)
  AND isfinite(volatility_1h) AND isfinite(volatility_4h) AND isfinite(hl_spread) AND isfinite(bar_return)
  AND isfinite(sma_distance) AND isfinite(rsi14)
"""

DATASET_PROFILE_SQL = f"""
SELECT count(*) AS total_samples, avg(CASE WHEN target THEN 1.0 ELSE 0.0 END) AS positive_rate,
       count(DISTINCT symbol) AS symbols_count,
       (SELECT epoch_ms(max("timestamp") - CAST(180 AS BIGINT) * 86400000) FROM candles_1m) AS range_start,
       (SELECT epoch_ms(max("timestamp")) FROM candles_1m) AS range_end
FROM ({LABELLED_ROWS_SQL}) r
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT symbol, ts, CASE WHEN row_number() OVER (ORDER BY ts, symbol) - 1 < floor(count(*) OVER () * 0.8)
                        THEN 'train' ELSE 'test' END AS split
FROM ({LABELLED_ROWS_SQL}) r
"""

WALK_FORWARD_FOLDS_SQL = f"""
WITH p AS (SELECT symbol, ts, row_number() OVER (ORDER BY ts, symbol) - 1 AS pos, count(*) OVER () AS n
           FROM ({LABELLED_ROWS_SQL}) r),
q AS (SELECT p.*, f.fold, p.n - (5 - f.fold) * (p.n // 6) AS start, p.n // 6 AS size
      FROM p CROSS JOIN (SELECT range AS fold FROM range(5)) f)
SELECT CAST(fold AS INTEGER) AS fold, symbol, ts,
       CASE WHEN pos >= start AND pos < start + size THEN 'test' ELSE 'train' END AS role
FROM q WHERE pos < start + size
"""

SPLIT_BY_DATE_SQL = f"""
SELECT symbol, ts,
       CASE WHEN ts < epoch_ms(((SELECT max("timestamp") FROM candles_1m) - CAST(14 AS BIGINT) * 86400000) // 86400000 * 86400000)
            THEN 'train' ELSE 'holdout' END AS split
FROM ({BARS_300_SQL}) b
"""

WRITE_HOLDOUT_SQL = f"""
SELECT symbol, ts, open, high, low, close, volume FROM ({BARS_300_SQL}) b
WHERE ts >= epoch_ms(((SELECT max("timestamp") FROM candles_1m) - CAST(14 AS BIGINT) * 86400000) // 86400000 * 86400000)
"""

SEMI_JOIN_TRAINING_UNIVERSE_SQL = f"""
SELECT symbol, "timestamp", open, high, low, close, volume FROM ({LATEST_CANDLES_SQL}) c
WHERE symbol IN (SELECT symbol FROM bucket_map WHERE bucket IN ('high', 'ultra'))
"""
