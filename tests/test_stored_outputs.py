"""Folder tables as streams, and tables that later runs must not overwrite."""

import datetime as dt

import pytest

from barflow.operators.ranking import rank_in_groups
from barflow.plans import monitoring
from barflow.plans.registry import DuplicateVersionError, register
from barflow.sources.tables import Tables
from barflow.streaming import candles as streams


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_file_and_folder_tables(spark, sf001, tmp_path, parts):
    table = spark.read.parquet(f"{sf001}/candles_1m.parquet").limit(3000)
    if parts > 1:
        table.repartition(parts).write.parquet(f"{tmp_path}/candles_1m.parquet")
    else:
        table.toPandas().to_parquet(f"{tmp_path}/candles_1m.parquet", coerce_timestamps="us")
    stored = streams.run_stream_ingest(spark, str(tmp_path), f"{tmp_path}/out")
    assert stored.count() == table.select("symbol", "timestamp").distinct().count() > 0


def test_registry_keeps_models_of_earlier_runs(spark, sf001, tmp_path):
    source = Tables(spark, sf001).model_registry
    path, now = f"{tmp_path}/registry", dt.datetime(2025, 7, 1)
    for version in ("20250701_000000", "20250702_000000"):
        register(spark, path, source, "weekly", version, now, 300, "models/x", "{}")
    registry = spark.read.parquet(path)
    assert registry.count() == source.count() + 2
    assert registry.select("model_id").distinct().count() == registry.count()
    with pytest.raises(DuplicateVersionError):
        register(spark, path, source, "weekly", "20250702_000000", now, 300, "models/x", "{}")


def test_one_drift_row_for_a_version_under_two_tags(spark, sf001):
    t = Tables(spark, sf001)
    twice = t.model_registry.unionByName(t.model_registry.selectExpr(
        "model_id + 1000 as model_id", "'other' as tag", "version", "created_at", "bar_sec", "path", "metadata"))
    assert monitoring.drift_scores(t.performance_log, twice).count() == t.performance_log.count()


def test_rank_positions_are_long(spark):
    ranked = rank_in_groups(spark.range(5), [], ["id"])
    assert dict(ranked.dtypes)["rank"] == "bigint"
