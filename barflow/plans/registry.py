"""Model registry queries: newest version per tag, retention, CV summaries, registration."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.sources.registry import parsed_metadata, resolved_tag
from barflow.sources.sinks import add_rows, path_exists, stored_or

UNTAGGED = "untagged"


def _tagged(registry: DataFrame) -> DataFrame:
    return parsed_metadata(registry).withColumn("tag", F.coalesce(resolved_tag(), F.lit(UNTAGGED)))


def latest_model_version(registry: DataFrame) -> DataFrame:
    """Per tag the greatest version (``yyyyMMdd_HHmmss`` compares as text) and the tag's row count."""
    r = _tagged(registry)
    return r.groupBy("tag").agg(
        F.max_by(F.struct("version", "model_id", "created_at", "bar_sec"), F.col("version")).alias("v"),
        F.count(F.lit(1)).alias("versions"),
    ).select("tag", "v.version", "v.model_id", "v.created_at", "v.bar_sec", "versions")


def version_retention(registry: DataFrame, keep: int = 7) -> DataFrame:
    """Rank of each model within its tag, newest first; all but the newest ``keep`` expire.

    The registry holds one row per saved model, so a per-tag window is small.
    """
    r = _tagged(registry)
    w = Window.partitionBy("tag").orderBy(F.col("version").desc(), F.col("model_id").desc())
    ranked = r.select("model_id", "tag", "version", F.row_number().over(w).cast("int").alias("rank_in_tag"))
    return ranked.withColumn("expired", F.col("rank_in_tag") > F.lit(int(keep)))


def _mean(arr: str):
    return F.aggregate(F.col(arr), F.lit(0.0), lambda a, x: a + x) / F.size(arr)


def _std_pop(arr: str):
    mean = _mean(arr)
    return F.sqrt(F.aggregate(F.col(arr), F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)) / F.size(arr))


def cv_summary(registry: DataFrame) -> DataFrame:
    """Mean, population deviation and fold list of CV accuracy and AUC per model."""
    m = parsed_metadata(registry).select(
        "model_id",
        F.col("m.cross_validation.all_scores").alias("acc"),
        F.col("m.cross_validation.all_auc").alias("all_auc"),
    ).where((F.size("acc") > 0) & (F.size("all_auc") > 0))
    return m.select(
        "model_id",
        F.size("all_auc").cast("int").alias("folds"),
        _mean("acc").alias("mean_accuracy"),
        _std_pop("acc").alias("std_accuracy"),
        _mean("all_auc").alias("mean_auc"),
        _std_pop("all_auc").alias("std_auc"),
        "all_auc",
    )


class DuplicateVersionError(ValueError):
    """The registry already holds this version under this tag."""


def version_stamp(when: dt.datetime) -> str:
    """``yyyyMMdd_HHmmss`` of a UTC time."""
    return when.astimezone(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")


def register(spark: SparkSession, path: str, source: DataFrame, tag: str | None, version: str, created_at: dt.datetime,
             bar_sec: int, model_path: str, metadata_json: str) -> None:
    """Adds a model to the registry at ``path``, which starts as a copy of ``source`` and keeps every later model."""
    registry = stored_or(spark, path, source)
    grown = append_model(registry, tag, version, created_at, bar_sec, model_path, metadata_json)
    new = grown.where((F.col("version") == F.lit(version)) & F.col("tag").eqNullSafe(F.lit(tag).cast("string")))
    rows = spark.createDataFrame(new.collect(), registry.schema)  # one row
    add_rows(spark, path, source, rows)


def _reject_known(registry: DataFrame, tag: str | None, version: str) -> None:
    same = registry.where(F.col("version") == F.lit(version)).where(F.col("tag").eqNullSafe(F.lit(tag).cast("string")))
    if not same.isEmpty():
        raise DuplicateVersionError(f"version {version} already registered under tag {tag!r}")


def new_version(registry: DataFrame, created: dt.datetime | None = None) -> tuple[dt.datetime, str]:
    """A model's time of creation and its version; without a given time, the next second that no model has yet."""
    if created is not None:
        created = created.replace(microsecond=0)
        return created, version_stamp(created)
    created = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    while not registry.where(F.col("version") == version_stamp(created)).isEmpty():
        created += dt.timedelta(seconds=1)
    return created, version_stamp(created)


def publish_model(spark: SparkSession, output_dir: str, source: DataFrame, model: PipelineModel, tag: str | None, bar_sec: int,
                  metadata: Callable[[str], str], created: dt.datetime | None = None, folder: str | None = None) -> tuple[str, str]:
    """Saves a model under ``output_dir`` and adds it to the registry there; returns its version and path.

    A version is the second of creation.  Without ``created`` it is the next one that no model has yet.  A given one
    that the tag already has is rejected before anything is written, and no saved model is ever replaced.
    """
    path = os.path.join(output_dir, "registry")
    registry = stored_or(spark, path, source)
    created, version = new_version(registry, created)
    _reject_known(registry, tag, version)
    model_path = os.path.join(output_dir, "models", folder or tag or UNTAGGED, version)
    model.write().save(model_path)
    register(spark, path, source, tag, version, created, bar_sec, model_path, metadata(version))
    return version, model_path


def newest_saved_model(spark: SparkSession, registry: DataFrame, tag: str, bar_sec: int) -> tuple[str, str] | None:
    """Version and path of the tag's newest model for this bar width whose folder exists."""
    models = _tagged(registry).where((F.col("tag") == tag) & (F.col("bar_sec") == bar_sec) & F.col("path").isNotNull())
    for row in models.orderBy(F.desc("version"), F.desc("model_id")).select("version", "path").toLocalIterator():
        if path_exists(spark, row["path"]):
            return row["version"], row["path"]
    return None


def append_model(registry: DataFrame, tag: str | None, version: str, created_at: dt.datetime, bar_sec: int,
                 path: str, metadata_json: str) -> DataFrame:
    """The registry with one new row; ``model_id`` is the greatest existing id plus one.

    A version already present under the same tag is rejected and nothing changes.
    """
    spark = registry.sparkSession
    _reject_known(registry, tag, version)
    next_id = registry.agg(F.coalesce(F.max("model_id"), F.lit(0)) + F.lit(1)).first()[0]
    row = spark.createDataFrame(
        [(int(next_id), tag, version, created_at, int(bar_sec), path, metadata_json)], registry.schema
    )
    return registry.unionByName(row)


# Reference SQL (DuckDB).
LATEST_MODEL_VERSION_SQL = """
WITH r AS (SELECT *, coalesce(json_extract_string(metadata, '$.model_info.tag'), tag, 'untagged') AS t
           FROM model_registry)
SELECT t AS tag, max(version) AS version, arg_max(model_id, version) AS model_id,
       arg_max(created_at, version) AS created_at, arg_max(bar_sec, version) AS bar_sec, count(*) AS versions
FROM r GROUP BY t
"""

VERSION_RETENTION_SQL = """
WITH r AS (SELECT *, coalesce(json_extract_string(metadata, '$.model_info.tag'), tag, 'untagged') AS t
           FROM model_registry)
SELECT model_id, t AS tag, version,
       row_number() OVER (PARTITION BY t ORDER BY version DESC, model_id DESC) AS rank_in_tag,
       row_number() OVER (PARTITION BY t ORDER BY version DESC, model_id DESC) > 7 AS expired
FROM r
"""

CV_SUMMARY_SQL = """
WITH r AS (SELECT model_id,
                  CAST(json_extract(metadata, '$.cross_validation.all_scores') AS DOUBLE[]) AS acc,
                  CAST(json_extract(metadata, '$.cross_validation.all_auc') AS DOUBLE[]) AS auc
           FROM model_registry)
SELECT model_id, len(auc) AS folds, list_avg(acc) AS mean_accuracy, list_stddev_pop(acc) AS std_accuracy,
       list_avg(auc) AS mean_auc, list_stddev_pop(auc) AS std_auc, auc AS all_auc
FROM r WHERE len(acc) > 0 AND len(auc) > 0
"""
