"""Live signals from a registered model: its saved classifier scores each symbol's latest 15-minute bar.

Unlike the daily signals, which look stored scores up, this job works for a
model that was promoted a moment ago.  If the tag has no saved model for the
bar width yet, one is fitted on the stored bars and registered.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions import live_keep_count
from barflow.models import classifier as clf
from barflow.operators.bars import bars_from_raw
from barflow.operators.features import build_features
from barflow.operators.frames import with_one_row
from barflow.operators.ranking import rank_in_groups
from barflow.plans.common import greatest_candle_time
from barflow.plans.registry import newest_saved_model
from barflow.plans.signals import SignalRun, latest_bar
from barflow.plans.training import TrainingRun, fit_and_register
from barflow.session import new_work_path
from barflow.sources.sinks import append_json_lines, read_parquet, stored_or, write_json_document, write_parquet
from barflow.sources.tables import Tables

BAR_SEC = 900
COLUMNS = ("symbol string, ts timestamp, model_version string, proba double, rank int, emitted boolean, bucket string, "
           "entry_price double, tp_price double, sl_price double")


def saved_or_fitted(tables: Tables, output_dir: str, tag: str, params: clf.TreeParams, days_back: int = 180) -> tuple[str, str] | None:
    """Version and path of the tag's newest saved 15-minute model, fitted first if there is none; None if that fails."""
    registry = stored_or(tables.spark, os.path.join(output_dir, "registry"), tables.model_registry)
    saved = newest_saved_model(tables.spark, registry, tag, BAR_SEC)
    if saved is None:
        run = TrainingRun(tables, days_back, BAR_SEC, params, candles=tables.candles_15m)
        if run.has_both_classes():
            done = fit_and_register(run, output_dir, tag, days_back, folds=0)
            saved = (done["version"], done["path"])
        run.release()
    return saved


class ModelSignalRun(SignalRun):
    """A live run whose probabilities come from a saved model instead of the score table."""

    def __init__(self, tables: Tables, version: str, model_path: str, now: Column, **settings):
        super().__init__(tables, now, version, bar_sec=BAR_SEC, bars=bars_from_raw(tables.candles_15m, BAR_SEC), **settings)
        healthy = self.status.where(F.col("status") == "ok").select("symbol")
        bars = latest_bar(build_features(self.bars.join(healthy, "symbol", "left_semi"), BAR_SEC))
        path = new_work_path(tables.spark, "scored-symbols")
        write_parquet(clf.score(PipelineModel.load(model_path), bars, keep=["symbol", "ts", "close"]).join(self.universe, "symbol"), path)
        self.scored = read_parquet(tables.spark, path)

    def scored_latest(self) -> DataFrame:
        return self.scored

    def ranked(self) -> DataFrame:
        """Every scored symbol with its rank, whether it is emitted, and its prices (null without a risk level)."""
        ranked = rank_in_groups(self.scored, [], [F.col("proba").desc(), F.col("symbol").asc()])
        above = self.scored.agg(F.count_if(F.col("proba") >= self.min_proba).alias("_above"))
        emitted = (F.col("proba") >= self.min_proba) & (F.col("rank") <= live_keep_count(F.col("_above"), self.percentile))
        entry = F.col("close")
        return with_one_row(ranked, above).join(self.levels, "bucket", "left").select(
            "symbol", "ts", F.lit(self.version).alias("model_version"), "proba", F.col("rank").cast("int").alias("rank"),
            emitted.alias("emitted"), "bucket", entry.alias("entry_price"),
            (entry * (F.lit(1.0) + F.col("tp_pct") / F.lit(100.0))).alias("tp_price"),
            (entry * (F.lit(1.0) - F.col("sl_pct") / F.lit(100.0))).alias("sl_price"), "tp_pct", "sl_pct")


def model_signals(tables: Tables, output_dir: str, tag: str = "production", now: Column | None = None,
                  params: clf.TreeParams = clf.FAST, **settings) -> DataFrame:
    """Scores, ranks and emits; writes the signal document (also without signals), a run-log line and a snapshot of all scores.

    ``settings`` are those of ``SignalRun``: ``buckets``, ``percentile``, ``min_proba``, ``profile``, ``min_bars``, ``max_age_hours``.
    """
    spark = tables.spark
    if now is None:
        newest = greatest_candle_time(tables.candles_15m)
        now = F.timestamp_millis(F.lit(0 if newest is None else int(newest) + BAR_SEC * 1000))
    saved = saved_or_fitted(tables, output_dir, tag, params)
    if saved is None:
        empty = SignalRun(tables, now, "none", bar_sec=BAR_SEC, bars=bars_from_raw(tables.candles_15m, BAR_SEC), **settings)
        nothing = spark.createDataFrame([], COLUMNS + ", tp_pct double, sl_pct double")
        write_json_document(empty.document(nothing), f"{output_dir}/document")
        append_json_lines(empty.diagnostics(nothing).select(F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"), "*"), f"{output_dir}/run_log")
        return nothing.drop("tp_pct", "sl_pct")
    run = ModelSignalRun(tables, *saved, now, **settings)
    path = new_work_path(spark, "model-signals")
    write_parquet(run.ranked(), path)
    ranked = read_parquet(spark, path)
    signals = ranked.where("emitted")
    write_json_document(run.document(signals), f"{output_dir}/document")
    write_parquet(run.snapshot(), f"{output_dir}/snapshots", mode="append")
    append_json_lines(run.diagnostics(signals).select(F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"), "*"), f"{output_dir}/run_log")
    return ranked.drop("tp_pct", "sl_pct")


def run_model_signals(spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings) -> DataFrame:
    return model_signals(Tables(spark, data_dir), output_dir or new_work_path(spark, "model-signals-run"), **settings)
