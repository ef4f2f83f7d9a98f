"""Streaming ingest, bars and signals over candle files as they arrive.

Candles may arrive at any lateness and more than once, so no watermark can
close a key or a bar for good.  Each micro-batch is therefore merged into
the keyed candle store with the batch upsert (latest arrival wins, only the
touched date partitions are rewritten), and everything derived from the
store is recomputed for exactly those dates.  Every batch write is an
idempotent overwrite of whole partitions, so a replayed batch after a
restart from the checkpoint changes nothing, and the final tables equal the
batch jobs run over all candles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions import utc_date
from barflow.operators.bars import BAR_COLUMNS, resample_ohlcv
from barflow.plans.day_summaries import ensure_days, read_days, stored_feeds
from barflow.plans.ingest import read_store, remove_path, upsert_candles
from barflow.plans.signals import SIGNAL_COLUMNS, SignalRun
from barflow.session import new_work_path
from barflow.sources.candles import CANDLE_COLUMNS
from barflow.sources.sinks import write_parquet
from barflow.sources.tables import CANDLE_SCHEMA, Tables

BAR_SCHEMA = "symbol string, ts timestamp, open double, high double, low double, close double, volume double, date date"


def candle_stream(spark: SparkSession, folder: str, file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Candle files appearing in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(CANDLE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


def refresh_bars(spark: SparkSession, store_path: str, bars_path: str, dates: list, bar_sec: int = 300) -> None:
    """Recomputes the bars of the given dates from the store and swaps those partitions in.

    A bar never spans two UTC dates when ``bar_sec`` divides a day, so a
    date's bars depend only on that date's candles.
    """
    if not dates:
        return
    candles = read_store(spark, store_path).where(F.col("date").isin(dates)).drop("date")
    bars = resample_ohlcv(candles, bar_sec).withColumn("date", utc_date(F.col("ts")))
    staging = new_work_path(spark, "staged-bars")
    write_parquet(bars.hint("rebalance", F.col("date")), staging, partition_by=["date"])
    (spark.read.schema(BAR_SCHEMA).parquet(staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(bars_path))
    remove_path(spark, staging)


def read_bars(spark: SparkSession, bars_path: str) -> DataFrame:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(bars_path)
    if not jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path):
        return spark.createDataFrame([], BAR_SCHEMA).select(*BAR_COLUMNS)
    return spark.read.schema(BAR_SCHEMA).parquet(bars_path).select(*BAR_COLUMNS)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest(spark: SparkSession, source: DataFrame, store_path: str, checkpoint: str) -> None:
    """Merges every micro-batch into the keyed store; runs until the available files are done."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_candles(spark, store_path, batch)

    _run(source.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def stream_bars(spark: SparkSession, source: DataFrame, store_path: str, bars_path: str, checkpoint: str,
                bar_sec: int = 300) -> None:
    """Keeps a bar table current: each batch updates the store, then rebuilds its touched dates."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        touched = [r["date"] for r in upsert_candles(spark, store_path, batch).collect()]
        refresh_bars(spark, store_path, bars_path, touched, bar_sec)

    _run(source.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def stream_signals(spark: SparkSession, source: DataFrame, tables: Tables, store_path: str, bars_path: str,
                   signals_path: str, checkpoint: str, bar_sec: int = 300, days_path: str | None = None, **signal_params) -> None:
    """Re-scores after every batch with ``now`` = the greatest candle time seen plus one minute.

    A batch reads the stored candles of the dates it touches and nothing older:
    how many bars each symbol has, and its latest one, come from the store's summary
    per day in ``days_path`` (by default beside the store).  The signal table is
    overwritten as a whole each batch, so replays never duplicate signals; the
    ranking spans all symbols because live selection keeps a share of all candidates.
    """
    days_path = days_path or f"{store_path.rstrip('/')}-days"
    ensure_days(read_store(spark, store_path), days_path, bar_sec)

    def merge(batch: DataFrame, batch_id: int) -> None:
        touched = [r["date"] for r in upsert_candles(spark, store_path, batch, days_path=days_path, bar_sec=bar_sec).collect()]
        refresh_bars(spark, store_path, bars_path, touched, bar_sec)
        days = read_days(spark, days_path)
        latest = days.agg(F.max("last_ms")).first()[0]
        if latest is None:
            return
        now = F.timestamp_millis(F.lit(int(latest) + 60_000))
        run = SignalRun(tables, now=now, feeds=stored_feeds(days), bar_sec=bar_sec, **signal_params)
        write_parquet(run.signals(), signals_path)

    _run(source.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def stored_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored 1-minute candles as a stream, whether the table is one file or a folder of part files."""
    table = f"{data_dir}/candles_1m.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return candle_stream(spark, table)
    return candle_stream(spark, data_dir, "candles_1m.parquet")


def run_stream_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Streams the stored 1-minute candle files into a fresh keyed store; returns the store."""
    out = output_dir or new_work_path(spark, "stream-ingest")
    stream_ingest(spark, stored_candles(spark, data_dir), f"{out}/store", f"{out}/checkpoint")
    return read_store(spark, f"{out}/store").select(*CANDLE_COLUMNS)


def run_stream_bars(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_dir or new_work_path(spark, "stream-bars")
    stream_bars(spark, stored_candles(spark, data_dir), f"{out}/store", f"{out}/bars", f"{out}/checkpoint")
    return read_bars(spark, f"{out}/bars")


def run_stream_signals(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_dir or new_work_path(spark, "stream-signals")
    stream_signals(spark, stored_candles(spark, data_dir), Tables(spark, data_dir),
                   f"{out}/store", f"{out}/bars", f"{out}/signals", f"{out}/checkpoint")
    path = f"{out}/signals"
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path):
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(SIGNAL_COLUMNS, [
            "string", "timestamp", "double", "string", "double", "double", "double", "double", "double"])))
    return spark.read.parquet(path).select(*SIGNAL_COLUMNS)

