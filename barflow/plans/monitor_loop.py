"""The monitoring loop: evaluate a model on recent bars, log it, raise alerts, decide, and retrain if needed."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.models import classifier as clf
from barflow.plans import monitoring
from barflow.plans.common import greatest_candle_time, latest_version
from barflow.plans.datasets import MS_PER_DAY
from barflow.plans.evaluation import RecentEvaluation
from barflow.plans.training import TrainingRun, fit_and_register, score_complete_bars, warm_start_job
from barflow.session import new_work_path
from barflow.sources.sinks import add_rows, path_exists, stored_or
from barflow.sources.tables import Tables

COLUMNS = ("model_version string, samples bigint, accuracy double, auc double, baseline_auc double, drift_score double, "
           "alerts array<string>, decision string, priority string, new_version string")


def _own_scores(tables: Tables, registry: DataFrame, version: str, days_back: int) -> DataFrame | None:
    """Scores by the version's saved model, if the score table has none and the model is there."""
    if not tables.model_scores.where(F.col("model_version") == version).isEmpty():
        return None
    paths = registry.where((F.col("version") == version) & F.col("path").isNotNull()).select("path").distinct().toLocalIterator()
    saved = next((r["path"] for r in paths if path_exists(tables.spark, r["path"])), None)
    if saved is None:
        return None
    since = F.timestamp_millis(F.lit((greatest_candle_time(tables.candles_1m) or 0) - (days_back + 1) * MS_PER_DAY))
    scores = score_complete_bars(tables, PipelineModel.load(saved), since=since)
    return scores.select(F.lit(version).alias("model_version"), "symbol", "ts", "proba")


def _retrain(tables: Tables, output_dir: str, decision: str, params: clf.TreeParams, folds: int) -> str | None:
    """The version fitted for a decision; None if nothing is to be fitted or the training rows lack a class."""
    if decision == "emergency":
        run = TrainingRun(tables, 90, params=params)
        version = fit_and_register(run, output_dir, "emergency", 90, folds)["version"] if run.has_both_classes() else None
        run.release()
        return version
    if decision == "drift_hotfix":
        row = warm_start_job(tables, output_dir, params=params, folds=folds).first()
        return row["version"] if row else None
    return None


def monitor_and_retrain(tables: Tables, output_dir: str, version: str | None = None, days_back: int = 7,
                        params: clf.TreeParams = clf.FAST, folds: int = 5) -> DataFrame:
    """One round of the loop; the log and the registry under ``output_dir`` keep what earlier rounds added.

    An ``emergency`` fits a new model on the last 90 days, a ``drift_hotfix`` extends the production model.
    Without any bar to evaluate there is no row and nothing is logged.
    """
    spark = tables.spark
    log_path = os.path.join(output_dir, "performance_log")
    registry = stored_or(spark, os.path.join(output_dir, "registry"), tables.model_registry)
    version = version or latest_version(tables.model_scores)
    found = None
    if version is not None:
        scores = _own_scores(tables, registry, version, days_back)
        found = RecentEvaluation(tables, version, days_back, scores=scores).result().first()
    if found is None:
        return spark.createDataFrame([], COLUMNS)
    log = stored_or(spark, log_path, tables.performance_log)
    log_id = (log.agg(F.max("id")).first()[0] or 0) + 1
    entry = spark.createDataFrame(
        [(log_id, version, found["accuracy"], found["auc"])], "id bigint, model_version string, test_accuracy double, test_auc double")
    verdict = monitoring.drift_scores(entry, registry).join(monitoring.drift_alerts(entry, registry), "id").join(
        monitoring.retrain_decision(entry, registry), "id").first()
    notes = "Alerts: " + "; ".join(verdict["alerts"]) if verdict["alerts"] else None
    row = (log_id, dt.datetime.now(dt.timezone.utc), version, found["accuracy"], found["auc"], found["samples"], verdict["drift_score"],
           verdict["decision"] != "none", notes)
    names = ["id", "timestamp", "model_version", "test_accuracy", "test_auc", "samples_evaluated", "feature_drift_score",
             "retrain_triggered", "notes"]
    values = dict(zip(names, row, strict=True))
    schema = tables.performance_log.schema
    add_rows(spark, log_path, tables.performance_log, spark.createDataFrame([tuple(values[n] for n in schema.names)], schema))
    new_version = _retrain(tables, output_dir, verdict["decision"], params, folds)
    return spark.createDataFrame([(
        version, found["samples"], found["accuracy"], found["auc"], verdict["baseline_auc"], verdict["drift_score"], verdict["alerts"],
        verdict["decision"], verdict["priority"], new_version)], COLUMNS)


def run_monitor_and_retrain(spark: SparkSession, data_dir: str, output_dir: str | None = None, version: str | None = None,
                            days_back: int = 7) -> DataFrame:
    return monitor_and_retrain(Tables(spark, data_dir), output_dir or new_work_path(spark, "monitoring"), version, days_back)
