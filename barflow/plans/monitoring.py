"""Model monitoring: drift of logged evaluations, alerts, retrain decisions, history.

Drift is two-sided on purpose: an accuracy far above its reference is as
suspicious as one far below, so improvements raise drift alerts too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.operators.frames import with_one_row
from barflow.sources.registry import DEFAULT_BASELINE_AUC, parsed_metadata

REFERENCE_ACCURACY = 0.90
LOW_ACCURACY = 0.85
LOW_AUC = 0.75
DRIFT_LIMIT = 0.05


def baseline_aucs(registry: DataFrame) -> DataFrame:
    """Per registered version: the CV mean AUC, the accuracy and AUC the model was trained to."""
    return parsed_metadata(registry).select(
        F.col("version").alias("model_version"),
        F.col("m.cross_validation.mean_auc").alias("cv_mean_auc"),
        F.col("m.performance.accuracy").alias("train_accuracy"),
        F.col("m.performance.auc").alias("train_auc"),
    )


def with_drift(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Log rows with ``baseline_auc`` (0.785 without a CV result), the two drifts and their maximum."""
    # one version may be registered under several tags: its newest entry counts
    newest = registry.groupBy("version").agg(F.max("model_id").alias("model_id"))
    base = baseline_aucs(registry.join(newest, ["version", "model_id"], "left_semi")).select("model_version", "cv_mean_auc")
    df = log.join(base, "model_version", "left").withColumn(
        "baseline_auc", F.coalesce(F.col("cv_mean_auc"), F.lit(DEFAULT_BASELINE_AUC))
    )
    acc_drift = F.abs(F.col("test_accuracy") - F.lit(REFERENCE_ACCURACY))
    auc_drift = F.abs(F.col("test_auc") - F.col("baseline_auc"))
    return df.withColumns({"acc_drift": acc_drift, "auc_drift": auc_drift}).withColumn(
        "drift_score", F.greatest("acc_drift", "auc_drift")
    )


def drift_scores(log: DataFrame, registry: DataFrame) -> DataFrame:
    return with_drift(log, registry).select("id", "baseline_auc", "acc_drift", "auc_drift", "drift_score")


def alert_codes(acc: Column, auc: Column, acc_drift: Column, auc_drift: Column) -> Column:
    """Alert codes in fixed order; a null metric raises none of its alerts."""
    return F.array_compact(
        F.array(
            F.when(acc < F.lit(LOW_ACCURACY), F.lit("LOW_ACCURACY")),
            F.when(auc < F.lit(LOW_AUC), F.lit("LOW_AUC")),
            F.when(acc_drift > F.lit(DRIFT_LIMIT), F.lit("ACCURACY_DRIFT")),
            F.when(auc_drift > F.lit(DRIFT_LIMIT), F.lit("AUC_DRIFT")),
        )
    )


def drift_alerts(log: DataFrame, registry: DataFrame) -> DataFrame:
    d = with_drift(log, registry)
    return d.select("id", alert_codes(F.col("test_accuracy"), F.col("test_auc"), F.col("acc_drift"), F.col("auc_drift")).alias("alerts"))


def decision(acc: Column, auc: Column, baseline: Column, drift_threshold: float = DRIFT_LIMIT):
    """``emergency``/``critical``, else ``drift_hotfix``/``high``, else ``none``/``normal``."""
    emergency = (acc < F.lit(LOW_ACCURACY)) | (auc < F.lit(LOW_AUC))
    hotfix = (baseline - auc) > F.lit(drift_threshold)
    d = F.when(emergency, "emergency").when(hotfix, "drift_hotfix").otherwise("none")
    p = F.when(emergency, "critical").when(hotfix, "high").otherwise("normal")
    return d, p


def retrain_decision(log: DataFrame, registry: DataFrame, drift_threshold: float = DRIFT_LIMIT) -> DataFrame:
    d = with_drift(log, registry)
    dec, pri = decision(F.col("test_accuracy"), F.col("test_auc"), F.col("baseline_auc"), drift_threshold)
    return d.select("id", dec.alias("decision"), pri.alias("priority"))


def performance_history(log: DataFrame, days: int = 30, now: Column | None = None) -> DataFrame:
    """Log rows of the last ``days`` days up to ``now`` (default: the newest log time), newest first."""
    if now is None:
        latest = log.agg(F.max("timestamp").alias("_now"))
        df = with_one_row(log, latest)
        now = F.col("_now")
    else:
        df = log
    window = (F.col("timestamp") >= now - F.make_dt_interval(F.lit(int(days)))) & (F.col("timestamp") <= now)
    return df.where(window).select(
        "id", "timestamp", "model_version", "test_accuracy", "test_auc", "samples_evaluated",
        F.col("feature_drift_score").alias("drift_score"), "retrain_triggered", "notes",
    ).orderBy(F.col("timestamp").desc(), F.col("id").desc())


# Reference SQL (DuckDB).
_DRIFT_CTE = """
d AS (
    SELECT l.*, coalesce(b.cv, 0.785) AS baseline_auc,
           abs(l.test_accuracy - 0.90) AS acc_drift,
           abs(l.test_auc - coalesce(b.cv, 0.785)) AS auc_drift
    FROM performance_log l
    LEFT JOIN (SELECT version,
                      TRY_CAST(json_extract_string(metadata, '$.cross_validation.mean_auc') AS DOUBLE) AS cv
               FROM model_registry) b ON b.version = l.model_version)
"""

DRIFT_SCORES_SQL = f"""
WITH {_DRIFT_CTE}
SELECT id, baseline_auc, acc_drift, auc_drift,
       CASE WHEN acc_drift IS NULL THEN auc_drift WHEN auc_drift IS NULL THEN acc_drift
            ELSE greatest(acc_drift, auc_drift) END AS drift_score
FROM d
"""

DRIFT_ALERTS_SQL = f"""
WITH {_DRIFT_CTE}
SELECT id, list_filter([CASE WHEN test_accuracy < 0.85 THEN 'LOW_ACCURACY' END,
                        CASE WHEN test_auc < 0.75 THEN 'LOW_AUC' END,
                        CASE WHEN acc_drift > 0.05 THEN 'ACCURACY_DRIFT' END,
                        CASE WHEN auc_drift > 0.05 THEN 'AUC_DRIFT' END], lambda x: x IS NOT NULL) AS alerts
FROM d
"""

RETRAIN_DECISION_SQL = f"""
WITH {_DRIFT_CTE}
SELECT id,
       CASE WHEN test_accuracy < 0.85 OR test_auc < 0.75 THEN 'emergency'
            WHEN baseline_auc - test_auc > 0.05 THEN 'drift_hotfix' ELSE 'none' END AS decision,
       CASE WHEN test_accuracy < 0.85 OR test_auc < 0.75 THEN 'critical'
            WHEN baseline_auc - test_auc > 0.05 THEN 'high' ELSE 'normal' END AS priority
FROM d
"""

PERFORMANCE_HISTORY_SQL = """
SELECT id, "timestamp", model_version, test_accuracy, test_auc, samples_evaluated,
       feature_drift_score AS drift_score, retrain_triggered, notes
FROM performance_log
WHERE "timestamp" >= (SELECT max("timestamp") FROM performance_log) - INTERVAL 30 DAY
  AND "timestamp" <= (SELECT max("timestamp") FROM performance_log)
ORDER BY "timestamp" DESC, id DESC
"""
