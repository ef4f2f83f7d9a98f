import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barflow.operators.bars import BARS_300_SQL
from barflow.plans.ingest import UPSERT_CANDLES_SQL, read_store
from barflow.plans.signals import DAILY_SIGNALS_SQL
from barflow.sources.candles import CANDLE_COLUMNS
from barflow.sources.tables import Tables
from barflow.streaming import candles as sc
from tests.compare import assert_same


@pytest.fixture(scope="module")
def split_files(spark, sf001, tmp_path_factory):
    """The stored candles cut into five files by arrival time, written as separate drops."""
    src = Tables(spark, sf001).candles_1m
    folder = tmp_path_factory.mktemp("drops")
    ranked = src.withColumn("part", F.ntile(5).over(Window.orderBy("created_at", "symbol", "timestamp")))
    paths = []
    for p in range(1, 6):
        path = str(folder / f"drop_{p}")
        ranked.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, paths, folder):
    """Copies the given drops into one watched folder (files only appear, never change)."""
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(folder, f"{os.path.basename(p)}-{f}")
                if not os.path.exists(target):
                    with open(os.path.join(p, f), "rb") as a, open(target, "wb") as b:
                        b.write(a.read())


def test_stream_ingest_restart_equals_batch(spark, split_files, duck, tmp_path):
    watched = str(tmp_path / "watched")
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    _stage(spark, split_files[:2], watched)
    sc.stream_ingest(spark, sc.candle_stream(spark, watched, files_per_batch=1), store, ckpt)
    _stage(spark, split_files[2:], watched)
    sc.stream_ingest(spark, sc.candle_stream(spark, watched, files_per_batch=1), store, ckpt)
    got = read_store(spark, store).select(*CANDLE_COLUMNS)
    assert assert_same(got, duck, UPSERT_CANDLES_SQL, key=["symbol", "timestamp"]) > 0


def test_replayed_batch_changes_nothing(spark, split_files, duck, tmp_path):
    watched = str(tmp_path / "watched")
    store = str(tmp_path / "store")
    _stage(spark, split_files, watched)
    sc.stream_ingest(spark, sc.candle_stream(spark, watched, files_per_batch=2), store, str(tmp_path / "c1"))
    # a fresh checkpoint replays every batch into the same store
    sc.stream_ingest(spark, sc.candle_stream(spark, watched), store, str(tmp_path / "c2"))
    got = read_store(spark, store).select(*CANDLE_COLUMNS)
    assert assert_same(got, duck, UPSERT_CANDLES_SQL, key=["symbol", "timestamp"]) > 0


def test_stream_bars_reflect_late_rows(spark, split_files, duck, tmp_path):
    watched = str(tmp_path / "watched")
    _stage(spark, split_files, watched)
    sc.stream_bars(spark, sc.candle_stream(spark, watched, files_per_batch=1), str(tmp_path / "store"),
                   str(tmp_path / "bars"), str(tmp_path / "ckpt"))
    got = sc.read_bars(spark, str(tmp_path / "bars"))
    assert assert_same(got, duck, BARS_300_SQL, key=["symbol", "ts"]) > 0


def test_stream_signals_equal_batch(spark, sf001, split_files, duck, tmp_path):
    watched = str(tmp_path / "watched")
    _stage(spark, split_files, watched)
    sc.stream_signals(spark, sc.candle_stream(spark, watched, files_per_batch=2), Tables(spark, sf001),
                      str(tmp_path / "store"), str(tmp_path / "bars"), str(tmp_path / "signals"), str(tmp_path / "ckpt"))
    got = spark.read.parquet(str(tmp_path / "signals"))
    assert_same(got, duck, DAILY_SIGNALS_SQL, key=["symbol"])
