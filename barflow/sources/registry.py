"""Model registry, stored backtest reports and probability snapshots.

The nested JSON documents are parsed with declared schemas (nothing is
inferred), flattened to one row per model, report element or snapshot entry,
and given the defaults the monitors rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions import whole_json
from barflow.operators.frames import with_one_row


# Training metrics fall back to this AUC when a model carries no CV result.
DEFAULT_BASELINE_AUC = 0.785

METADATA_SCHEMA = (
    "struct<"
    "model_info:struct<filename:string, timestamp:string, model_type:string, version:string, tag:string>, "
    "data_info:struct<timestamp:string, days_back:int, total_samples:bigint, positive_rate:double, "
    "feature_names:array<string>, symbols_count:int, data_range:struct<start:bigint, end:bigint>>, "
    "performance:struct<accuracy:double, auc:double, feature_importance:map<string,double>, "
    "training_samples:bigint, test_samples:bigint>, "
    "cross_validation:struct<mean_accuracy:double, std_accuracy:double, mean_auc:double, std_auc:double, "
    "all_scores:array<double>, all_auc:array<double>>, "
    "feature_names:array<string>, symbols:array<string>>"
)

REPORT_ROWS_SCHEMA = "array<struct<percentile:double, trades:bigint, avg_pct:double, win_rate:double>>"
FEE_REPORT_SCHEMA = (
    "struct<passed:boolean, raw_avg_return:double, fee_adjusted_return:double, trades:bigint, "
    "win_rate:double, fee_pct:double, target_return:double>"
)


def parsed_metadata(registry: DataFrame) -> DataFrame:
    """Registry rows with ``m``, the parsed metadata (null when it is not a JSON object)."""
    return registry.withColumn("m", whole_json(F.col("metadata"), METADATA_SCHEMA))


def resolved_tag():
    """The metadata tag, else the registry tag."""
    return F.coalesce(F.col("m.model_info.tag"), F.col("tag"))


def scan_model_metadata(registry: DataFrame) -> DataFrame:
    """One flat row per registered model with defaults for absent fields."""
    m = parsed_metadata(registry)
    feature_names = F.col("m.feature_names")
    return m.select(
        "model_id",
        "version",
        resolved_tag().alias("tag"),
        F.col("m.data_info.days_back").alias("days_back"),
        F.col("m.data_info.total_samples").alias("total_samples"),
        F.col("m.data_info.positive_rate").alias("positive_rate"),
        F.col("m.performance.accuracy").alias("accuracy"),
        F.col("m.performance.auc").alias("auc"),
        F.col("m.cross_validation.mean_auc").alias("cv_mean_auc"),
        F.coalesce(F.col("m.cross_validation.mean_auc"), F.lit(DEFAULT_BASELINE_AUC)).alias("baseline_auc"),
        F.when(feature_names.isNotNull(), F.size(feature_names)).cast("int").alias("feature_count"),
        F.when(F.col("m").isNotNull(), F.col("m.performance.feature_importance").isNotNull()).alias("has_importance"),
    )


def scan_backtest_reports(reports: DataFrame) -> DataFrame:
    """Flat metric rows of stored reports; a missing metric is 0.

    Array bodies give one row per element; an object body (a fee report)
    gives one row with ``avg_pct`` from ``raw_avg_return``; a null, empty or
    unparsable body gives one all-zero row.  Every report keeps position 0.
    """
    arr = whole_json(F.col("body"), REPORT_ROWS_SCHEMA)
    obj = whole_json(F.col("body"), FEE_REPORT_SCHEMA)
    fee_row = F.array(
        F.struct(
            F.lit(None).cast("double").alias("percentile"),
            F.col("o.trades").alias("trades"),
            F.col("o.raw_avg_return").alias("avg_pct"),
            F.col("o.win_rate").alias("win_rate"),
        )
    )
    empty_row = F.array(
        F.struct(
            F.lit(None).cast("double").alias("percentile"),
            F.lit(0).cast("bigint").alias("trades"),
            F.lit(0.0).alias("avg_pct"),
            F.lit(0.0).alias("win_rate"),
        )
    )
    rows = (
        F.when(F.size(F.col("a")) > 0, F.col("a"))
        .when(F.col("o").isNotNull(), fee_row)
        .otherwise(empty_row)
    )
    df = reports.withColumn("a", arr).withColumn("o", obj).withColumn("rows", rows)
    e = df.select("report_id", "model_id", "kind", "created_at", F.posexplode("rows").alias("position", "r"))
    return e.select(
        "report_id",
        F.col("position").cast("int").alias("position"),
        "model_id",
        "kind",
        F.col("r.percentile").alias("percentile"),
        F.coalesce(F.col("r.trades"), F.lit(0)).cast("bigint").alias("trades"),
        F.coalesce(F.col("r.avg_pct"), F.lit(0.0)).alias("avg_pct"),
        F.coalesce(F.col("r.win_rate"), F.lit(0.0)).alias("win_rate"),
        "created_at",
    )


SNAPSHOT_NAME = r"^probs_(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})Z\.json$"


def probability_snapshots(snapshots: DataFrame) -> DataFrame:
    """Long rows ``(snapshot_ts, symbol, proba)`` of every stored snapshot.

    The time comes from the file name (UTC).  Empty snapshots give no rows
    but still count when deciding which snapshot is the latest.
    """
    parts = [F.regexp_extract("file_name", SNAPSHOT_NAME, i) for i in range(1, 7)]
    valid_name = F.col("file_name").rlike(SNAPSHOT_NAME)
    ts = F.try_make_timestamp(
        parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("int"),
        parts[3].cast("int"), parts[4].cast("int"), parts[5].cast("decimal(16,6)"), F.lit("UTC"),
    )
    parsed = snapshots.select(
        F.when(valid_name, ts).alias("snapshot_ts"), whole_json(F.col("body"), "map<string,double>").alias("probs")
    ).where(F.col("snapshot_ts").isNotNull() & F.col("probs").isNotNull())
    latest = parsed.agg(F.max("snapshot_ts").alias("latest_ts"))
    rows = parsed.select("snapshot_ts", F.explode("probs").alias("symbol", "proba"))
    return with_one_row(rows, latest).select(
        "snapshot_ts", "symbol", "proba", (F.col("snapshot_ts") == F.col("latest_ts")).alias("is_latest")
    )


# Reference SQL (DuckDB).
SCAN_MODEL_METADATA_SQL = """
WITH r AS (SELECT *, (CASE WHEN json_valid(metadata) THEN json_type(metadata) END) = 'OBJECT' AS ok FROM model_registry)
SELECT model_id, version,
       coalesce(CASE WHEN ok THEN json_extract_string(metadata, '$.model_info.tag') END, tag) AS tag,
       TRY_CAST(CASE WHEN ok THEN json_extract_string(metadata, '$.data_info.days_back') END AS INTEGER) AS days_back,
       TRY_CAST(CASE WHEN ok THEN json_extract_string(metadata, '$.data_info.total_samples') END AS BIGINT) AS total_samples,
       TRY_CAST(CASE WHEN ok THEN json_extract_string(metadata, '$.data_info.positive_rate') END AS DOUBLE) AS positive_rate,
       TRY_CAST(CASE WHEN ok THEN json_extract_string(metadata, '$.performance.accuracy') END AS DOUBLE) AS accuracy,
       TRY_CAST(CASE WHEN ok THEN json_extract_string(metadata, '$.performance.auc') END AS DOUBLE) AS auc,
       TRY_CAST(CASE WHEN ok THEN json_extract_string(metadata, '$.cross_validation.mean_auc') END AS DOUBLE) AS cv_mean_auc,
       coalesce(TRY_CAST(CASE WHEN ok THEN json_extract_string(metadata, '$.cross_validation.mean_auc') END AS DOUBLE), 0.785) AS baseline_auc,
       CAST(CASE WHEN ok THEN json_array_length(metadata, '$.feature_names') END AS INTEGER) AS feature_count,
       CASE WHEN ok THEN json_extract(metadata, '$.performance.feature_importance') IS NOT NULL END AS has_importance
FROM r
"""

PROBABILITY_SNAPSHOTS_SQL = """
WITH s AS (
    SELECT strptime(regexp_extract(file_name, '^probs_(\\d{8}T\\d{6})Z\\.json$', 1), '%Y%m%dT%H%M%S') AS snapshot_ts, body
    FROM prob_snapshots
    WHERE regexp_matches(file_name, '^probs_\\d{8}T\\d{6}Z\\.json$') AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'),
e AS (SELECT snapshot_ts, unnest(json_keys(body)) AS symbol, body FROM s)
SELECT snapshot_ts, symbol, CAST(json_extract(body, '$."' || symbol || '"') AS DOUBLE) AS proba,
       snapshot_ts = (SELECT max(snapshot_ts) FROM s) AS is_latest
FROM e
"""
